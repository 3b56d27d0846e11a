SELECT booking_id, listing_id, arrived_at,
       concat_ws(
           ',',
           CASE WHEN bad_dates THEN 'bad_dates' END,
           CASE WHEN bad_revenue THEN 'bad_revenue' END,
           CASE WHEN bad_status THEN 'bad_status' END,
           CASE WHEN booking_id || listing_id || host_id || booking_status || total_price_usd
                     || check_in || check_out IS NULL THEN 'missing_value' END,
           CASE WHEN orphan THEN 'orphan' END
       ) AS reasons
FROM booking_faults
WHERE reasons <> ''
