SELECT DISTINCT review_id, booking_id, host_id, rating, reviewed_at
FROM stg_reviews
JOIN stg_bookings USING (booking_id)
WHERE host_id IS NOT NULL
