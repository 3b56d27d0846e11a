WITH departures AS (
    SELECT listing_id, check_out AS vacant_from, (
               SELECT min(other.check_in) FROM current_stays other
               WHERE other.listing_id = stay.listing_id AND other.check_out > stay.check_out
           ) AS vacant_until
    FROM (SELECT DISTINCT listing_id, check_out FROM current_stays) stay
)
SELECT listing_id, vacant_from, vacant_until, (vacant_until - vacant_from)::INT AS vacant_nights,
       min_nights, vacant_nights < min_nights AS is_unsellable
FROM departures
LEFT JOIN ({listings_before infinity}) USING (listing_id)
WHERE vacant_from < vacant_until
