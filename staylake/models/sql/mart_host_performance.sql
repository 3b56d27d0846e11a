WITH booked AS (
    SELECT host_id,
           count(*) AS total_bookings,
           count(DISTINCT listing_id) AS active_listings,
           sum(total_price_usd)::DECIMAL(20, 2) AS total_revenue_usd,
           avg(total_price_usd) AS avg_booking_value,
           count(*) FILTER (booking_status = 'cancelled') AS cancelled_bookings,
           ({as_hundredths [100 * cancelled_bookings, total_bookings]})::DECIMAL(5, 2)
               AS cancellation_rate_pct
    FROM int_bookings_enriched
    GROUP BY host_id
), rated AS (
    SELECT host_id,
           count(*) AS total_reviews,
           ({as_hundredths [sum(COLUMNS('^(rating|cleanliness|communication|location|value)$')),
                            count(COLUMNS('^(rating|cleanliness|communication|location|value)$'))]}
           )::DECIMAL(4, 2) AS 'avg_\1'
    FROM int_bookings_enriched
    JOIN stg_reviews USING (booking_id)
    GROUP BY host_id
)
SELECT *, ['No reviews yet', 'Needs improvement', 'Good', 'Top rated', 'Elite'][
              1 + (avg_rating > 0)::INT + (avg_rating >= 4)::INT + (avg_rating >= 4.5)::INT
                + (avg_rating >= 4.8 AND is_superhost)::INT
          ] AS performance_tier
FROM (
    SELECT host_id, host_name, host_email, city, country, is_superhost, host_since, total_listings,
           response_rate, acceptance_rate, is_identity_verified,
           coalesce(COLUMNS(booked.* EXCLUDE (host_id)), '0'),
           coalesce(COLUMNS(rated.* EXCLUDE (host_id)), '0')
    FROM stg_hosts
    LEFT JOIN booked USING (host_id)
    LEFT JOIN rated USING (host_id)
)
