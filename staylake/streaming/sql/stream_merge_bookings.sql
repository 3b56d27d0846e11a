{bookings_enriched_before infinity}
