SELECT listing_id, valid_from AS changed_on, old_price_usd, price_usd AS new_price_usd,
       100 * (price_usd - old_price_usd)::DOUBLE / nullif(old_price_usd, 0) AS change_pct,
       (valid_from - lag(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from))::INT
           AS days_at_old_price
FROM (
    SELECT *, lag(price_usd) OVER (PARTITION BY listing_id ORDER BY valid_from) AS old_price_usd
    FROM listing_versions
    WHERE price_usd IS NOT NULL
)
WHERE price_usd IS DISTINCT FROM old_price_usd
QUALIFY old_price_usd IS NOT NULL
