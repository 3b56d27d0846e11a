SELECT city, country,
       (row_number() OVER (place ORDER BY total_revenue_usd DESC, listing_id))::INT AS city_rank,
       listing_id, total_revenue_usd,
       100 * total_revenue_usd::DOUBLE / nullif(sum(total_revenue_usd) OVER place, 0) AS city_share_pct
FROM (SELECT DISTINCT city, country, listing_id, total_revenue_usd FROM int_listings_with_metrics)
WINDOW place AS (PARTITION BY city, country)
QUALIFY city_rank <= 3
