-- The latest row of each host among those that arrived before a moment. Nulls sort last.
SELECT * EXCLUDE (arrived_at)
FROM host_deliveries
WHERE arrived_at < TIMESTAMP '$1'
QUALIFY row_number() OVER (
    PARTITION BY host_id
    ORDER BY ingestion_date DESC, arrived_at DESC, host_name DESC, host_email DESC,
             host_since DESC, city DESC, country DESC, is_superhost DESC, total_listings DESC,
             response_rate DESC, acceptance_rate DESC, is_identity_verified DESC
) = 1
