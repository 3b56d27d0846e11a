WITH states AS (
    SELECT feed.*, run_date::DATE AS valid_from
    FROM ranked_$1_feed feed
    JOIN (
        VALUES ('2024-07-01', '2024-07-01'), ('2024-10-01', '2024-10-01'), ('2025-01-01', 'infinity')
    ) runs (run_date, sees_until) ON arrived_at < sees_until::TIMESTAMP
    QUALIFY age = min(age) OVER (PARTITION BY $1_id, run_date)
)
{versions_by $1_id}
