SELECT listing_id, strftime(night, '%Y-%m') AS stay_month,
       count(DISTINCT booking_id) AS stays,
       count(DISTINCT night)::INT AS booked_nights,
       100 * booked_nights / day(last_day(min(night))) AS occupancy_pct,
       sum(coalesce(total_price_usd, 0)::DOUBLE / (check_out - check_in)) AS earned_usd
FROM (SELECT *, unnest(range(check_in, check_out, INTERVAL 1 DAY)) AS night FROM current_stays)
GROUP BY listing_id, stay_month
