WITH states AS (
    SELECT feed.*, run_time::TIMESTAMP AS valid_from
    FROM ranked_$1_feed feed
    JOIN (
        VALUES ('2024-12-28 00:00:00'), ('2024-12-28 08:00:00'), ('2024-12-28 20:00:00'),
               ('2025-01-01 00:00:00')
    ) runs (run_time) ON arrived_at < run_time::TIMESTAMP OR run_time LIKE '2025%'
    QUALIFY age = min(age) OVER (PARTITION BY $1_id, run_time)
)
{versions_by $1_id}
