-- The latest row of each listing among those that arrived before a moment. Nulls sort last.
SELECT * EXCLUDE (arrived_at)
FROM listing_deliveries
WHERE arrived_at < TIMESTAMP '$1'
QUALIFY row_number() OVER (
    PARTITION BY listing_id
    ORDER BY ingestion_date DESC, arrived_at DESC, host_id DESC, neighbourhood DESC, city DESC,
             country DESC, room_type DESC, price_usd DESC, min_nights DESC, max_nights DESC,
             availability_365 DESC, rating DESC, review_count DESC, created_at DESC
) = 1
