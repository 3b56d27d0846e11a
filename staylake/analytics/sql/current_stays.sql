SELECT * FROM latest_bookings WHERE booking_status <> 'cancelled' AND check_out > check_in
