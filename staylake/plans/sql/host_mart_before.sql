WITH int_bookings_enriched AS ({bookings_enriched_before $1}),
     stg_reviews AS ({reviews_before $1}),
     stg_hosts AS ({hosts_before $1})
SELECT * FROM ({mart_host_performance})
