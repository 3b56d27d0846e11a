WITH stored AS ({listing_metrics_before 2024-10-01}),
batch AS (
    SELECT * FROM ({listing_metrics_before infinity})
    WHERE ingestion_date > (SELECT max(ingestion_date) FROM stored)
)
SELECT * FROM batch
UNION ALL
SELECT * FROM stored ANTI JOIN batch USING (listing_id)
