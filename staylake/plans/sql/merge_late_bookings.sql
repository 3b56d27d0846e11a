SELECT fresh.*,
       CASE WHEN stored.booking_id IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM fresh THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ({bookings_enriched_before infinity}) fresh
LEFT JOIN ({bookings_enriched_before 2024-10-01}) stored ON stored.booking_id = fresh.booking_id
