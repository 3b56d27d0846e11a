-- The versions that a table of states amounts to; the including statement defines it.
SELECT * EXCLUDE (arrived_at, day, tracked, age),
       lead(valid_from) OVER (PARTITION BY $1 ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY $1 ORDER BY valid_from)
)
