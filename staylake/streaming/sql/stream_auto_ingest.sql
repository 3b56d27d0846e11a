SELECT path AS source_path, field[1] AS booking_id, field[2] AS listing_id, field[3] AS guest_id,
       field[4] AS host_id, field[5] AS check_in, field[6] AS check_out, field[7] AS nights,
       field[8] AS total_price_usd, field[9] AS booking_status, field[10] AS payment_method,
       field[11] AS created_at, ingestion_date
FROM loaded_records
WHERE entity = 'bookings'
