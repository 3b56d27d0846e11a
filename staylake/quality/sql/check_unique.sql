SELECT table_name, column_name, text AS key_value, occurrences
FROM (
    {value_counts raw_listings} HAVING column_name = 'listing_id'
    UNION ALL {value_counts stg_listings} HAVING column_name = 'listing_id'
    UNION ALL {value_counts int_listings_with_metrics} HAVING column_name = 'listing_id'
    UNION ALL {value_counts raw_bookings} HAVING column_name = 'booking_id'
    UNION ALL {value_counts stg_bookings} HAVING column_name = 'booking_id'
    UNION ALL {value_counts int_bookings_enriched} HAVING column_name = 'booking_id'
    UNION ALL {value_counts raw_reviews} HAVING column_name = 'review_id'
    UNION ALL {value_counts stg_reviews} HAVING column_name = 'review_id'
    UNION ALL {value_counts raw_hosts} HAVING column_name = 'host_id'
    UNION ALL {value_counts stg_hosts} HAVING column_name = 'host_id'
)
WHERE occurrences > 1
