SELECT entity, entity_id, price_usd, room_type, availability_365, rating, superhost, response_rate,
       acceptance_rate, total_listings, ingestion_date, valid_from, valid_to, is_current
FROM (
    SELECT 'listing' AS entity, listing_id AS entity_id, * FROM ({timed_snapshots_of listing})
    UNION ALL BY NAME
    SELECT 'host' AS entity, host_id AS entity_id, * FROM ({timed_snapshots_of host})
)
