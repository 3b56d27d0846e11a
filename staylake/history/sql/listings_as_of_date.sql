SELECT present.listing_id,
       present.valid_from AS current_since,
       present.price_usd AS current_price_usd,
       present.room_type AS current_room_type,
       past.valid_from AS past_since,
       past.price_usd AS past_price_usd,
       past.room_type AS past_room_type,
       (
           SELECT count(*) FROM listing_versions later
           WHERE later.listing_id = present.listing_id AND later.valid_from > DATE '2024-06-30'
       ) AS later_versions
FROM listing_versions present
LEFT JOIN listing_versions past ON past.listing_id = present.listing_id
    AND past.valid_from <= DATE '2024-06-30' AND past.until > DATE '2024-06-30'
WHERE present.valid_to IS NULL
