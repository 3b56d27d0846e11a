SELECT booking_id, total_price_usd, booking_status
FROM int_bookings_enriched
WHERE booking_status <> 'cancelled' AND total_price_usd <= 0
