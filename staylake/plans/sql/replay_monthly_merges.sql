WITH months AS (
    SELECT DISTINCT date_trunc('month', arrived_at) + INTERVAL 1 MONTH AS until FROM raw_bookings
), marks AS (
    -- If the first run stores no date, no later row passes and the table never gets a mark.
    SELECT until, until = min(until) OVER () AS is_first,
           if(first(newest) OVER (ORDER BY until) IS NULL, NULL, newest) AS mark
    FROM (
        SELECT until, max(ingestion_date) AS newest
        FROM months LEFT JOIN booking_deliveries ON arrived_at < until
        GROUP BY until
    )
), cities AS (
    SELECT until, listing_id,
           first(city ORDER BY ingestion_date DESC, arrived_at DESC, host_id DESC,
                               neighbourhood DESC, city DESC) AS city
    FROM months JOIN listing_deliveries ON arrived_at < until
    GROUP BY until, listing_id
), batches AS (
    SELECT until, booking_id, listing_id, total_price_usd
    FROM (SELECT *, lag(mark) OVER (ORDER BY until) AS stored_mark FROM marks)
    JOIN booking_deliveries ON arrived_at < until
    WHERE is_first OR ingestion_date > stored_mark
    QUALIFY row_number() OVER (
        PARTITION BY until, booking_id
        ORDER BY ingestion_date DESC, arrived_at DESC, listing_id DESC, guest_id DESC, host_id DESC,
                 check_in DESC, check_out DESC, nights DESC, total_price_usd DESC
    ) = 1
), written AS (
    SELECT until AS written_at, lead(until) OVER by_run AS replaced_at,
           lag(until) OVER by_run IS NULL AS is_new, city, total_price_usd
    FROM batches LEFT JOIN cities USING (until, listing_id)
    WINDOW by_run AS (PARTITION BY booking_id ORDER BY until)
)
SELECT strftime(until - INTERVAL 1 MONTH, '%Y-%m') AS run_month,
       count(*) FILTER (written_at = until AND is_new) AS inserted,
       count(*) FILTER (written_at = until AND NOT is_new) AS updated,
       count(written_at) AS table_rows,
       mark AS high_water_mark,
       count(written_at) FILTER (city IS NULL) AS rows_without_city,
       coalesce(sum(total_price_usd), 0)::DECIMAL(20, 2) AS stored_amount_usd
FROM marks
LEFT JOIN written ON written_at <= until AND until < coalesce(replaced_at, 'infinity')
GROUP BY until, mark
