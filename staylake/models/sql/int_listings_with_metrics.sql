SELECT place.* EXCLUDE (rating, review_count, created_at, ingestion_date),
       earned.*,
       rated.* REPLACE (coalesce(rated.avg_rating, place.rating::DOUBLE) AS avg_rating),
       place.ingestion_date
FROM stg_listings place,
LATERAL (
    SELECT count(*) AS total_bookings,
           coalesce(sum(total_price_usd), 0)::DECIMAL(20, 2) AS total_revenue_usd,
           coalesce(avg(total_price_usd), 0) AS avg_booking_value
    FROM stg_bookings stay
    WHERE stay.listing_id = place.listing_id AND booking_status <> 'cancelled'
) earned,
LATERAL (
    SELECT count(*) AS total_reviews,
           avg(review.rating) AS avg_rating,
           coalesce(avg(COLUMNS('^(cleanliness|communication|location|value)$')), 0) AS 'avg_\1'
    FROM stg_reviews review
    WHERE review.listing_id = place.listing_id
) rated
