WITH months AS (
    SELECT city, country, booking_month, (booking_month || '-01')::DATE AS first_day,
           coalesce(sum(total_revenue_usd), 0)::DECIMAL(20, 2) AS revenue_usd
    FROM mart_revenue
    WHERE booking_month IS NOT NULL
    GROUP BY ALL
)
SELECT this.* EXCLUDE (first_day), previous.revenue_usd AS previous_revenue_usd,
       100 * (this.revenue_usd - previous.revenue_usd)::DOUBLE / nullif(previous.revenue_usd, 0)
           AS growth_pct,
       (sum(this.revenue_usd) OVER (
           PARTITION BY this.city, this.country, year(this.first_day) ORDER BY this.first_day
       ))::DECIMAL(20, 2) AS year_to_date_usd
FROM months this
LEFT JOIN months previous
    ON (previous.city, previous.country) IS NOT DISTINCT FROM (this.city, this.country)
    AND previous.first_day + INTERVAL 1 MONTH = this.first_day
