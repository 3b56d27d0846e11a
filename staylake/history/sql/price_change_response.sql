SELECT listing_id, changed_on, old_price_usd, new_price_usd, change_pct,
       count(*) FILTER (created_at - changed_on BETWEEN -28 AND -1) AS bookings_before,
       count(*) FILTER (created_at - changed_on BETWEEN 0 AND 27) AS bookings_after
FROM listing_price_changes
LEFT JOIN latest_bookings USING (listing_id)
GROUP BY ALL
