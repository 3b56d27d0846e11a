SELECT table_name,
       CASE split_part(table_name, '_', 1) WHEN 'raw' THEN 'bronze' WHEN 'mart' THEN 'gold'
            ELSE 'silver' END AS layer,
       row_count,
       count(passed) AS tests_run,
       count(*) FILTER (NOT passed) AS tests_failed,
       revenue_usd::DECIMAL(20, 2) AS revenue_usd
FROM table_sizes
LEFT JOIN data_test_suite USING (table_name)
GROUP BY ALL
