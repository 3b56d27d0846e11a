SELECT table_name, column_name, text AS bad_value, occurrences
FROM (
    {value_counts raw_listings} HAVING column_name = 'room_type'
    UNION ALL {value_counts stg_listings} HAVING column_name = 'room_type'
    UNION ALL {value_counts raw_bookings} HAVING column_name = 'booking_status'
    UNION ALL {value_counts stg_bookings} HAVING column_name = 'booking_status'
    UNION ALL {value_counts stg_reviews} HAVING column_name = 'rating'
)
WHERE NOT list_contains(CASE column_name
    WHEN 'room_type' THEN ['Entire home', 'Private room', 'Shared room']
    WHEN 'booking_status' THEN ['confirmed', 'cancelled', 'completed', 'pending']
    ELSE ['1.0', '2.0', '3.0', '4.0', '5.0']
END, text)
