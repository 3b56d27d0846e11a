SELECT performance_tier, count(*) AS hosts, count(*) FILTER (is_superhost) AS superhosts,
       sum(total_bookings)::BIGINT AS total_bookings,
       sum(total_revenue_usd)::DECIMAL(20, 2) AS total_revenue_usd
FROM mart_host_performance
GROUP BY ALL
