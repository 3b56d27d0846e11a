SELECT listing_id, host_id, trim(city, ' ') AS city, trim(room_type, ' ') AS room_type,
       try_cast({as_numeral price_usd} AS DECIMAL(10, 2)) AS price_usd,
       valid_from, valid_to, coalesce(valid_to, DATE 'infinity') AS until
FROM rebuild_listing_history
