WITH earlier AS (
    WITH stg_bookings AS (SELECT * FROM booking_deliveries WHERE arrived_at < '2024-10-01'),
         stg_listings AS (SELECT * FROM listing_deliveries WHERE arrived_at < '2024-10-01'),
         stg_hosts AS (SELECT * FROM host_deliveries WHERE arrived_at < '2024-10-01'),
         int_bookings_enriched AS ({int_bookings_enriched})
    SELECT * FROM ({mart_revenue})
), pairs AS (
    SELECT earlier.total_bookings IS NOT NULL AS in_old, later.total_bookings IS NOT NULL AS in_new,
           earlier, later
    FROM earlier
    FULL JOIN mart_revenue later
        ON (earlier.city, earlier.country, earlier.room_type, earlier.booking_month)
           IS NOT DISTINCT FROM (later.city, later.country, later.room_type, later.booking_month)
)
{changes_of total_bookings}
UNION ALL {changes_of confirmed_bookings}
UNION ALL {changes_of cancelled_bookings}
UNION ALL {changes_of completed_bookings}
UNION ALL {changes_of total_revenue_usd}
UNION ALL {changes_of avg_booking_value}
UNION ALL {changes_of cancellation_rate_pct}
