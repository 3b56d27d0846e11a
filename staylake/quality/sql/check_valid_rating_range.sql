SELECT review_id, listing_id, rating, cleanliness, communication, location, value
FROM stg_reviews
WHERE least(rating, cleanliness, communication, location, value) < 1
   OR greatest(rating, cleanliness, communication, location, value) > 5
