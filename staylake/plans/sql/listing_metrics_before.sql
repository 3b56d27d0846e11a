WITH stg_listings AS ({listings_before $1}),
     stg_bookings AS (SELECT * FROM booking_deliveries WHERE arrived_at < TIMESTAMP '$1'),
     stg_reviews AS (SELECT * FROM review_deliveries WHERE arrived_at < TIMESTAMP '$1')
SELECT * FROM ({int_listings_with_metrics})
