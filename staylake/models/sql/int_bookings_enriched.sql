SELECT booking_id, stay.listing_id, guest_id, stay.host_id, host_name, is_superhost,
       place.city, neighbourhood, room_type, price_usd AS listing_price_usd,
       check_in, check_out, nights, total_price_usd, booking_status, payment_method,
       stay.ingestion_date
FROM stg_bookings stay
LEFT JOIN stg_listings place ON place.listing_id = stay.listing_id
LEFT JOIN stg_hosts host ON host.host_id = stay.host_id
