WITH states AS (
    SELECT *, day AS valid_from
    FROM ranked_$1_feed
    WHERE day IS NOT NULL
    QUALIFY age = min(age) OVER (PARTITION BY $1_id, day)
)
{versions_by $1_id}
