{null_counts raw_listings} WHERE column_name IN ('listing_id', 'host_id', 'price_usd')
UNION ALL {null_counts raw_bookings} WHERE column_name IN ('booking_id', 'listing_id')
UNION ALL {null_counts raw_reviews} WHERE column_name IN ('review_id', 'rating')
UNION ALL {null_counts raw_hosts} WHERE column_name = 'host_id'
UNION ALL {null_counts stg_listings} WHERE column_name IN (
    'listing_id', 'host_id', 'price_usd', 'room_type', 'rating', 'city', 'ingestion_date'
)
UNION ALL {null_counts stg_bookings} WHERE column_name IN (
    'booking_id', 'listing_id', 'host_id', 'booking_status', 'total_price_usd', 'check_in',
    'check_out'
)
UNION ALL {null_counts stg_reviews} WHERE column_name IN (
    'review_id', 'listing_id', 'rating', 'cleanliness', 'communication'
)
UNION ALL {null_counts stg_hosts} WHERE column_name IN (
    'host_id', 'host_name', 'is_superhost', 'response_rate'
)
UNION ALL {null_counts int_bookings_enriched} WHERE column_name IN (
    'booking_id', 'listing_id', 'host_id', 'total_price_usd'
)
UNION ALL {null_counts int_listings_with_metrics} WHERE column_name IN ('listing_id', 'city')
