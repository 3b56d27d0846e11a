SELECT step_no, step, if(step = 'intermediate', 2, 1) AS attempts, sum(row_count)::BIGINT AS row_count
FROM (
    VALUES (1, 'snapshot', 'snap'), (2, 'staging', 'stg'), (3, 'intermediate', 'int'),
           (4, 'marts', 'mart')
) steps (step_no, step, prefix)
JOIN table_sizes ON prefix = split_part(table_name, '_', 1)
GROUP BY ALL
UNION ALL
SELECT 5, 'test', 1, count(*) FROM data_test_suite
