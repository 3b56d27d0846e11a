SELECT * EXCLUDE (last_arrival), last_arrival >= TIMESTAMP '2024-12-29' AS refreshed
FROM ({listing_metrics_before infinity})
JOIN (
    SELECT listing_id, max(arrived_at) AS last_arrival
    FROM (
        SELECT listing_id, arrived_at FROM listing_deliveries
        UNION ALL SELECT listing_id, arrived_at FROM booking_deliveries
        UNION ALL SELECT listing_id, arrived_at FROM review_deliveries
    )
    GROUP BY ALL
) USING (listing_id)
