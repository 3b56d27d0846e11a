SELECT booking_id, stay.listing_id, created_at,
       valid_from AS version_from, price_usd AS listed_price_usd,
       CASE WHEN nights > 0 THEN total_price_usd::DOUBLE / nights END AS paid_per_night_usd,
       paid_per_night_usd / nullif(price_usd, 0) AS price_ratio
FROM latest_bookings stay
LEFT JOIN listing_versions place
    ON place.listing_id = stay.listing_id AND valid_from <= created_at AND created_at < until
