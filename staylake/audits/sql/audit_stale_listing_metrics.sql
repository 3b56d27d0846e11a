SELECT fresh.listing_id, if(stored.listing_id IS NULL, 'missing', 'stale') AS finding,
       stored.total_bookings AS stored_bookings, fresh.total_bookings AS fresh_bookings,
       stored.total_revenue_usd AS stored_revenue_usd, fresh.total_revenue_usd AS fresh_revenue_usd,
       stored.total_reviews AS stored_reviews, fresh.total_reviews AS fresh_reviews
FROM ({listing_metrics_before infinity}) fresh
LEFT JOIN merge_listings_with_metrics stored ON stored.listing_id = fresh.listing_id
WHERE (stored_bookings, stored_revenue_usd, stored_reviews)
      IS DISTINCT FROM (fresh_bookings, fresh_revenue_usd, fresh_reviews)
