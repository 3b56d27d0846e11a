SELECT review_id, review.booking_id, review.listing_id, host_id,
       CASE WHEN review.booking_id IS NULL THEN 'no_booking_id'
            WHEN stay.booking_id IS NULL THEN 'unknown_booking'
            WHEN stay.listing_id <> review.listing_id THEN 'other_listing'
            WHEN guest_id <> reviewer_id THEN 'other_guest'
            WHEN booking_status = 'cancelled' THEN 'cancelled_stay'
            WHEN reviewed_at < check_out THEN 'before_check_out' END AS problem
FROM ({reviews_before infinity}) review
LEFT JOIN latest_bookings stay ON stay.booking_id = review.booking_id
WHERE problem IS NOT NULL
