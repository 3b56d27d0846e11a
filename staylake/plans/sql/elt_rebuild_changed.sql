SELECT table_name,
       table_name IN (
           'stg_reviews', 'int_listings_with_metrics', 'mart_listings', 'mart_host_performance'
       ) AS rebuilt,
       row_count,
       if(rebuilt, tests_run, 0) AS tests_run,
       if(rebuilt, tests_failed, 0) AS tests_failed,
       rebuilt AND tests_failed > 0 AS blocks_release
FROM table_summary
WHERE split_part(table_name, '_', 1) IN ('stg', 'int', 'mart')
