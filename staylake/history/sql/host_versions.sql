SELECT host_id, coalesce(superhost ILIKE 'true', false) AS is_superhost,
       try_cast({as_numeral response_rate} AS DECIMAL(5, 2)) AS response_rate,
       valid_from, valid_to, coalesce(valid_to, DATE 'infinity') AS until
FROM rebuild_host_history
