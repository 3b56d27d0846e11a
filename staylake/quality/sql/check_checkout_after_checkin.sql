SELECT booking_id, check_in, check_out, nights FROM stg_bookings WHERE check_out <= check_in
