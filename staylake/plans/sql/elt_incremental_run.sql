WITH int_bookings_enriched AS (SELECT * FROM merge_bookings_enriched)
SELECT * FROM ({mart_revenue})
