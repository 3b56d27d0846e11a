SELECT booking_id, listing_id, total_price_usd
FROM stg_bookings ANTI JOIN stg_listings USING (listing_id)
