SELECT 'raw_listings' AS table_name, count(*) AS row_count, NULL AS revenue_usd FROM raw_listings
UNION ALL SELECT 'raw_bookings', count(*), NULL FROM raw_bookings
UNION ALL SELECT 'raw_reviews', count(*), NULL FROM raw_reviews
UNION ALL SELECT 'raw_hosts', count(*), NULL FROM raw_hosts
UNION ALL SELECT 'snap_listings', count(DISTINCT listing_id), NULL FROM raw_listings
UNION ALL SELECT 'snap_hosts', count(DISTINCT host_id), NULL FROM raw_hosts
UNION ALL SELECT 'stg_listings', count(*), NULL FROM stg_listings
UNION ALL SELECT 'stg_bookings', count(*), NULL FROM stg_bookings
UNION ALL SELECT 'stg_reviews', count(*), NULL FROM stg_reviews
UNION ALL SELECT 'stg_hosts', count(*), NULL FROM stg_hosts
UNION ALL SELECT 'int_bookings_enriched', count(*), NULL FROM int_bookings_enriched
UNION ALL SELECT 'int_listings_with_metrics', count(*), sum(total_revenue_usd)
          FROM int_listings_with_metrics
UNION ALL SELECT 'mart_listings', count(*), sum(total_revenue_usd) FROM mart_listings
UNION ALL SELECT 'mart_revenue', count(*), sum(total_revenue_usd) FROM mart_revenue
UNION ALL SELECT 'mart_host_performance', count(*), sum(total_revenue_usd)
          FROM mart_host_performance
