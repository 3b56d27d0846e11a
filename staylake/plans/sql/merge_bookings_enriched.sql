WITH stored AS ({bookings_enriched_before 2024-10-01}),
batch AS (
    SELECT * FROM ({bookings_enriched_before infinity})
    WHERE ingestion_date > (SELECT max(ingestion_date) FROM stored)
)
SELECT * FROM batch
UNION ALL
SELECT * FROM stored ANTI JOIN batch USING (booking_id)
