SELECT listing_id, host_id,
       trim(neighbourhood, ' ') AS neighbourhood,
       trim(city, ' ') AS city,
       trim(country, ' ') AS country,
       trim(room_type, ' ') AS room_type,
       try_cast({as_numeral price_usd} AS DECIMAL(10, 2)) AS price_usd,
       try_cast({as_numeral min_nights} AS DECIMAL(38, 0)) AS min_nights,
       try_cast({as_numeral max_nights} AS DECIMAL(38, 0)) AS max_nights,
       try_cast({as_numeral availability_365} AS DECIMAL(38, 0)) AS availability_365,
       try_cast({as_numeral rating} AS DECIMAL(4, 2)) AS rating,
       try_cast({as_numeral review_count} AS DECIMAL(38, 0)) AS review_count,
       {as_day created_at} AS created_at,
       {as_day ingestion_date} AS ingestion_date,
       arrived_at
FROM raw_listings
WHERE listing_id IS NOT NULL AND host_id IS NOT NULL
