SELECT host_id,
       CASE WHEN host_name IS NOT NULL THEN coalesce(array_to_string(list_transform(
           regexp_extract_all(trim(host_name, ' '), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']+'),
           lambda run: upper(run[1]) || lower(run[2:])
       ), ''), '') END AS host_name,
       lower(trim(host_email, ' ')) AS host_email,
       {as_day host_since} AS host_since,
       trim(city, ' ') AS city,
       trim(country, ' ') AS country,
       coalesce(superhost ILIKE 'true', false) AS is_superhost,
       try_cast({as_numeral total_listings} AS DECIMAL(38, 0)) AS total_listings,
       try_cast({as_numeral response_rate} AS DECIMAL(5, 2)) AS response_rate,
       try_cast({as_numeral acceptance_rate} AS DECIMAL(5, 2)) AS acceptance_rate,
       coalesce(identity_verified ILIKE 'true', false) AS is_identity_verified,
       {as_day ingestion_date} AS ingestion_date,
       arrived_at
FROM raw_hosts
WHERE host_id IS NOT NULL
