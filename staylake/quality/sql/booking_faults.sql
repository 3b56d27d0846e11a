SELECT *,
       check_out <= check_in AS bad_dates,
       booking_status <> 'cancelled' AND total_price_usd <= 0 AS bad_revenue,
       booking_status NOT IN ('confirmed', 'cancelled', 'completed', 'pending') AS bad_status,
       listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM stg_listings) AS orphan
FROM typed_bookings
