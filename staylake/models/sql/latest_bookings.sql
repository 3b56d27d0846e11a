SELECT *
FROM ({bookings_before infinity})
JOIN (SELECT booking_id, count(*) AS deliveries FROM stg_bookings GROUP BY ALL) USING (booking_id)
