SELECT *,
       {as_day ingestion_date} AS day,
       (superhost, response_rate, acceptance_rate, total_listings) AS tracked,
       row_number() OVER (
           ORDER BY day DESC, arrived_at DESC, host_name DESC, host_email DESC, host_since DESC,
                    city DESC, country DESC, superhost DESC, total_listings DESC, response_rate DESC,
                    acceptance_rate DESC, identity_verified DESC, ingestion_date DESC
       ) AS age
FROM host_feed
WHERE host_id IS NOT NULL
