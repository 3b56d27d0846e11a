SELECT coalesce(earlier.performance_tier, 'Not yet listed') AS old_tier,
       later.performance_tier AS new_tier,
       count(*) AS hosts,
       sum(later.total_revenue_usd - coalesce(earlier.total_revenue_usd, 0))::DECIMAL(20, 2)
           AS revenue_change_usd
FROM ({host_mart_before infinity}) later
LEFT JOIN ({host_mart_before 2024-10-01}) earlier USING (host_id)
GROUP BY ALL
