WITH stg_bookings AS ({bookings_before $1}),
     stg_listings AS ({listings_before $1}),
     stg_hosts AS ({hosts_before $1})
SELECT * FROM ({int_bookings_enriched})
