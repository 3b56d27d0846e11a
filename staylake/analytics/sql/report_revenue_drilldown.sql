SELECT *, ({as_hundredths [100 * cancelled_bookings, total_bookings]})::DECIMAL(5, 2)
              AS cancellation_rate_pct
FROM (
    SELECT depth,
           if(depth >= 1, country, NULL) AS country,
           if(depth >= 2, city, NULL) AS city,
           if(depth >= 3, room_type, NULL) AS room_type,
           sum(COLUMNS(['total_bookings', 'cancelled_bookings']))::BIGINT,
           sum(total_revenue_usd)::DECIMAL(20, 2) AS total_revenue_usd
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM mart_revenue)
    GROUP BY ALL
)
