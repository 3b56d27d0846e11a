SELECT city, country, room_type, strftime(check_in, '%Y-%m') AS booking_month,
       count(*) AS total_bookings,
       count(*) FILTER (booking_status = 'confirmed') AS confirmed_bookings,
       count(*) FILTER (booking_status = 'cancelled') AS cancelled_bookings,
       count(*) FILTER (booking_status = 'completed') AS completed_bookings,
       sum(if(earns, total_price_usd, 0))::DECIMAL(20, 2) AS total_revenue_usd,
       ({as_hundredths [sum(earned), count(earned)]})::DECIMAL(10, 2) AS avg_booking_value,
       ({as_hundredths [100 * cancelled_bookings, total_bookings]})::DECIMAL(5, 2)
           AS cancellation_rate_pct
FROM (
    SELECT stay.*, place.country,
           booking_status <> 'cancelled' AS earns, if(earns, total_price_usd, NULL) AS earned
    FROM int_bookings_enriched stay
    JOIN stg_listings place USING (listing_id)
)
GROUP BY city, country, room_type, booking_month
