SELECT is_superhost, avg(avg_rating) AS avg_rating, avg(total_revenue_usd) AS avg_revenue_usd,
       count(*) AS hosts
FROM mart_host_performance
GROUP BY ALL
