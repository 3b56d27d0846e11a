SELECT strftime(created_at, '%Y-%m') AS created_month,
       CASE is_superhost WHEN true THEN 'superhost' WHEN false THEN 'regular' ELSE 'unknown' END
           AS host_status,
       count(*) AS bookings,
       count(*) FILTER (booking_status = 'cancelled') AS cancelled_bookings,
       count(DISTINCT stay.host_id) AS hosts,
       coalesce(sum(total_price_usd) FILTER (booking_status <> 'cancelled'), 0)::DECIMAL(20, 2)
           AS revenue_usd
FROM latest_bookings stay
LEFT JOIN host_versions host
    ON host.host_id = stay.host_id AND valid_from <= created_at AND created_at < until
WHERE created_at IS NOT NULL
GROUP BY ALL
