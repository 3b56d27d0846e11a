-- The latest row of each booking among those that arrived before a moment. Nulls sort last.
SELECT * EXCLUDE (arrived_at)
FROM booking_deliveries
WHERE arrived_at < TIMESTAMP '$1'
QUALIFY row_number() OVER (
    PARTITION BY booking_id
    ORDER BY ingestion_date DESC, arrived_at DESC, listing_id DESC, guest_id DESC, host_id DESC,
             check_in DESC, check_out DESC, nights DESC, total_price_usd DESC,
             booking_status DESC, payment_method DESC, created_at DESC
) = 1
