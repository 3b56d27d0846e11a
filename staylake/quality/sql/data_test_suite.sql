WITH findings AS (
    SELECT 'unique' AS test_name, table_name FROM check_unique
    UNION ALL SELECT 'accepted_values', table_name FROM check_accepted_values
    UNION ALL SELECT 'relationships', table_name FROM check_relationships
    UNION ALL SELECT 'no_orphan_bookings', 'stg_bookings' FROM check_no_orphan_bookings
    UNION ALL SELECT 'checkout_after_checkin', 'stg_bookings' FROM check_checkout_after_checkin
    UNION ALL SELECT 'positive_revenue', 'int_bookings_enriched' FROM check_positive_revenue
    UNION ALL SELECT 'valid_rating_range', 'stg_reviews' FROM check_valid_rating_range
), tests AS (
    SELECT test_name, unnest(tables) AS table_name, column_name
    FROM (
        VALUES ('unique', 'listing_id', ['raw_listings', 'stg_listings', 'int_listings_with_metrics']),
               ('unique', 'booking_id', ['raw_bookings', 'stg_bookings', 'int_bookings_enriched']),
               ('unique', 'review_id', ['raw_reviews', 'stg_reviews']),
               ('unique', 'host_id', ['raw_hosts', 'stg_hosts']),
               ('accepted_values', 'room_type', ['raw_listings', 'stg_listings']),
               ('accepted_values', 'booking_status', ['raw_bookings', 'stg_bookings']),
               ('accepted_values', 'rating', ['stg_reviews']),
               ('relationships', 'listing_id', ['stg_bookings', 'stg_reviews']),
               ('no_orphan_bookings', '', ['stg_bookings']),
               ('checkout_after_checkin', '', ['stg_bookings']),
               ('positive_revenue', '', ['int_bookings_enriched']),
               ('valid_rating_range', '', ['stg_reviews'])
    ) declared (test_name, column_name, tables)
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT test_name, table_name, column_name, count(findings.test_name) AS failures
    FROM tests LEFT JOIN findings USING (test_name, table_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'not_null', table_name, column_name, null_rows FROM check_not_null
)
