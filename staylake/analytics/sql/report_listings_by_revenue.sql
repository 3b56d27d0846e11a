SELECT rank() OVER (ORDER BY total_revenue_usd DESC) AS revenue_rank,
       listing_id, city, room_type, total_revenue_usd, occupancy_rate
FROM mart_listings
