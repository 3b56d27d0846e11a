SELECT * EXCLUDE (created_at),
       {as_day ingestion_date} AS day,
       (price_usd, room_type, availability_365, rating) AS tracked,
       row_number() OVER (
           ORDER BY day DESC, arrived_at DESC, host_id DESC, neighbourhood DESC, city DESC,
                    country DESC, room_type DESC, price_usd DESC, min_nights DESC, max_nights DESC,
                    availability_365 DESC, rating DESC, review_count DESC, created_at DESC,
                    ingestion_date DESC
       ) AS age
FROM listing_feed
WHERE listing_id IS NOT NULL
