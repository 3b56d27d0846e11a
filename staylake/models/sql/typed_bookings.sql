SELECT booking_id, listing_id, guest_id, host_id,
       {as_day check_in} AS check_in,
       {as_day check_out} AS check_out,
       try_cast({as_numeral nights} AS DECIMAL(38, 0)) AS nights,
       try_cast({as_numeral total_price_usd} AS DECIMAL(10, 2)) AS total_price_usd,
       lower(trim(booking_status, ' ')) AS booking_status,
       lower(trim(payment_method, ' ')) AS payment_method,
       {as_day created_at} AS created_at,
       {as_day ingestion_date} AS ingestion_date,
       arrived_at
FROM raw_bookings
