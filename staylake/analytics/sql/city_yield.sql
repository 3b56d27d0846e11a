WITH places AS (
    SELECT listing_id, city, country,
           if(created_at IS NULL, '-infinity'::DATE, least(created_at, first_stay)) AS since
    FROM ({listings_before infinity})
    LEFT JOIN (SELECT listing_id, min(check_in) AS first_stay FROM current_stays GROUP BY ALL)
        USING (listing_id)
), months AS (
    SELECT unnest(generate_series(
        min(stay_month || '-01')::DATE, max(stay_month || '-01')::DATE, INTERVAL 1 MONTH
    ))::DATE AS first_day
    FROM nightly_occupancy JOIN places USING (listing_id)
), offers AS (
    SELECT listing_id, city, country, strftime(first_day, '%Y-%m') AS stay_month,
           last_day(first_day) - greatest(since, first_day) + 1 AS nights
    FROM months JOIN places ON since <= last_day(first_day)
)
SELECT *, 100 * booked_nights / listed_nights AS occupancy_pct,
       earned_usd / nullif(booked_nights, 0) AS usd_per_booked_night,
       earned_usd / listed_nights AS usd_per_listed_night
FROM (
    SELECT city, country, stay_month, count(*) AS listings, sum(nights)::BIGINT AS listed_nights,
           coalesce(sum(stays), 0)::BIGINT AS stays,
           coalesce(sum(booked_nights), 0)::BIGINT AS booked_nights,
           coalesce(sum(earned_usd), 0) AS earned_usd
    FROM offers LEFT JOIN nightly_occupancy USING (listing_id, stay_month)
    GROUP BY ALL
)
