WITH int_bookings_enriched AS ({bookings_enriched_before infinity}),
     stg_listings AS ({listings_before infinity})
SELECT * FROM ({mart_revenue})
