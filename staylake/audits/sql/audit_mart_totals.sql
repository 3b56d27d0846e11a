WITH totals AS (
    SELECT source_name, coalesce(bookings, 0)::BIGINT AS bookings,
           coalesce(revenue_usd, 0)::DECIMAL(20, 2) AS revenue_usd
    FROM (
        SELECT 'latest_bookings', count(*), sum(total_price_usd)
        FROM latest_bookings WHERE booking_status <> 'cancelled'
        UNION ALL SELECT 'stg_bookings', count(*), sum(total_price_usd)
        FROM stg_bookings WHERE booking_status <> 'cancelled'
        UNION ALL SELECT 'mart_listings', sum(total_bookings), sum(total_revenue_usd)
        FROM mart_listings
        UNION ALL SELECT 'mart_revenue', sum(total_bookings), sum(total_revenue_usd)
        FROM mart_revenue
        UNION ALL SELECT 'mart_host_performance', sum(total_bookings), sum(total_revenue_usd)
        FROM mart_host_performance
    ) sources (source_name, bookings, revenue_usd)
)
SELECT totals.*, totals.bookings - baseline.bookings AS bookings_gap,
       (totals.revenue_usd - baseline.revenue_usd)::DECIMAL(20, 2) AS revenue_gap_usd
FROM totals
JOIN totals baseline ON baseline.source_name = 'latest_bookings'
