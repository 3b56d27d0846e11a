SELECT * FROM typed_bookings WHERE booking_id IS NOT NULL AND listing_id IS NOT NULL
