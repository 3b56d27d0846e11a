-- The latest row of each review among those that arrived before a moment. Nulls sort last.
SELECT * EXCLUDE (arrived_at)
FROM review_deliveries
WHERE arrived_at < TIMESTAMP '$1'
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY ingestion_date DESC, arrived_at DESC, booking_id DESC, listing_id DESC,
             reviewer_id DESC, rating DESC, cleanliness DESC, communication DESC, location DESC,
             value DESC, review_text DESC, reviewed_at DESC
) = 1
