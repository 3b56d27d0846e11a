-- Each landed file once, with its header and its further records as lists of fields.
WITH declared_headers (entity, names) AS (
    VALUES ('listings', 'listing_id,host_id,neighbourhood,city,country,room_type,price_usd,'
                     || 'min_nights,max_nights,availability_365,rating,review_count,created_at'),
           ('bookings', 'booking_id,listing_id,guest_id,host_id,check_in,check_out,nights,'
                     || 'total_price_usd,booking_status,payment_method,created_at'),
           ('reviews', 'review_id,booking_id,listing_id,reviewer_id,rating,cleanliness,'
                    || 'communication,location,value,review_text,reviewed_at'),
           ('hosts', 'host_id,host_name,host_email,host_since,city,country,superhost,'
                  || 'total_listings,response_rate,acceptance_rate,identity_verified')
), files AS (
    SELECT path,
           regexp_extract(path, '^(\w+)/ingestion_date=([^/]+)/[^/]+\.csv$', ['top', 'day']) AS parts,
           list_transform(
               regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^\r\n])+'),
               lambda record: list_transform(
                   regexp_extract_all(record || ',', '((?:"[^"]*"|[^,])*),', 1),
                   lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
               )
           ) AS records
    FROM (SELECT DISTINCT path, content FROM landing_files)
)
SELECT path, entity, if(entity IS NULL, NULL, parts.day) AS ingestion_date,
       string_split(names, ',') AS declared,
       if(entity IS NULL, NULL, records[1]) AS header,
       if(entity IS NULL, [], records[2:]) AS body
FROM files
LEFT JOIN declared_headers ON entity = parts.top
