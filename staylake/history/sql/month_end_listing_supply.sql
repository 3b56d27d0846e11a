SELECT month_end, city, room_type, count(*) AS listings, count(price_usd) AS priced_listings,
       avg(price_usd) AS avg_price_usd, median(price_usd::DOUBLE) AS median_price_usd
FROM (
    SELECT DISTINCT last_day(unnest(generate_series(min(valid_from), max(valid_from), INTERVAL 1 DAY)))
    FROM listing_versions
) calendar (month_end)
JOIN listing_versions ON valid_from <= month_end AND month_end < until
GROUP BY ALL
