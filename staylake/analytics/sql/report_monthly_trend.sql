SELECT booking_month,
       rank() OVER (PARTITION BY booking_month ORDER BY total_revenue_usd DESC NULLS FIRST)
           AS month_rank,
       city, country, room_type, total_revenue_usd, cancellation_rate_pct
FROM mart_revenue
