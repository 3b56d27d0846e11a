SELECT from_status, booking_status AS to_status, count(*) AS changes,
       count(DISTINCT booking_id) AS bookings, avg(ingestion_date - from_date) AS avg_days
FROM (
    SELECT *, lead(booking_status) OVER newest_first AS from_status,
           lead(ingestion_date) OVER newest_first AS from_date
    FROM booking_deliveries
    WHERE booking_status IS NOT NULL AND ingestion_date IS NOT NULL
    WINDOW newest_first AS (
        PARTITION BY booking_id
        ORDER BY ingestion_date DESC, arrived_at DESC, listing_id DESC, guest_id DESC, host_id DESC,
                 check_in DESC, check_out DESC, nights DESC, total_price_usd DESC, booking_status DESC
    )
)
WHERE from_status <> booking_status
GROUP BY ALL
