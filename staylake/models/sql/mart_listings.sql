SELECT listing_id, host_id, host_name, is_superhost, response_rate, acceptance_rate, host_since,
       neighbourhood, place.city, place.country, room_type, price_usd, min_nights, max_nights,
       availability_365, total_bookings, total_revenue_usd, avg_booking_value,
       (sign(availability_365) * ((millionths + 50) // 100)::BIGINT * 0.01)::DECIMAL(20, 2)
           AS occupancy_rate,
       total_reviews, avg_rating, avg_cleanliness, avg_communication, avg_location, avg_value,
       place.ingestion_date
FROM (
    SELECT *,
           nullif(abs(availability_365::HUGEINT), 0) AS open_days,
           (total_bookings::HUGEINT * 2000000 + open_days) // (2 * open_days) AS millionths
    FROM int_listings_with_metrics
) place
LEFT JOIN stg_hosts USING (host_id)
