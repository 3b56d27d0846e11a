SELECT listing_id, row_number() OVER (ORDER BY valid_from) AS version_no,
       price_usd, valid_from, valid_to, is_current
FROM rebuild_listing_history
WHERE listing_id = 'LST-001'
