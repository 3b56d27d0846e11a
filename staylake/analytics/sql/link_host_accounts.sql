WITH RECURSIVE holdings AS (
    SELECT host_id, 'address ' || host_email AS shared FROM stg_hosts WHERE host_email LIKE '%@%'
    UNION
    SELECT host_id, 'listing ' || listing_id FROM listing_feed SEMI JOIN stg_hosts USING (host_id)
), reached AS (
    SELECT host_id, host_id AS member FROM stg_hosts
    UNION
    SELECT reached.host_id, other.host_id
    FROM reached
    JOIN holdings own ON own.host_id = reached.member
    JOIN holdings other ON other.shared = own.shared
)
SELECT host_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reached
GROUP BY host_id
