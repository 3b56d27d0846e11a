SELECT city, sum(total_bookings)::BIGINT AS total_bookings,
       sum(mart.total_revenue_usd)::DECIMAL(20, 2) AS total_revenue_usd,
       100 * sum(mart.total_revenue_usd)::DOUBLE
           / (SELECT nullif(sum(total_revenue_usd), 0) FROM mart_revenue) AS revenue_share_pct
FROM mart_revenue mart
GROUP BY city
