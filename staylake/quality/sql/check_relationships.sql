SELECT *
FROM (
    SELECT 'stg_bookings' AS table_name, booking_id AS child_id, listing_id FROM stg_bookings
    UNION ALL SELECT 'stg_reviews', review_id, listing_id FROM stg_reviews
)
ANTI JOIN stg_listings USING (listing_id)
WHERE listing_id IS NOT NULL
