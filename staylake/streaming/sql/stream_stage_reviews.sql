SELECT DISTINCT * FROM stg_reviews
