SELECT stay.booking_id, listing_id, stay.check_in, stay.check_out, count(*) AS overlapping_stays
FROM current_stays stay
JOIN current_stays other USING (listing_id)
WHERE other.booking_id <> stay.booking_id
  AND other.check_in < stay.check_out AND stay.check_in < other.check_out
GROUP BY ALL
