SELECT city, country, strftime(check_in, '%Y-%m') AS stay_month, days_ahead,
       count(*) FILTER (is_made) AS stays,
       coalesce(sum(total_price_usd) FILTER (is_made), 0)::DECIMAL(20, 2) AS revenue_usd,
       100 * revenue_usd::DOUBLE / nullif(sum(total_price_usd), 0) AS revenue_share_pct
FROM (
    SELECT *, date_trunc('month', check_in)::DATE - created_at >= days_ahead AS is_made
    FROM (SELECT *, unnest([180, 120, 90, 60, 30, 14, 7, 0]) AS days_ahead FROM current_stays)
)
JOIN ({listings_before infinity}) USING (listing_id)
GROUP BY city, country, stay_month, days_ahead
