WITH heard AS (
    SELECT table_name, day AS ingestion_date, count(*) AS delivered_rows,
           count(*) FILTER (arrived_at::DATE > day) AS late_rows,
           max(arrived_at::DATE - day)::INT AS max_delay_days
    FROM (
        SELECT *, {as_day folder} AS day
        FROM (
            SELECT 'raw_listings', ingestion_date, arrived_at FROM raw_listings
            UNION ALL SELECT 'raw_bookings', ingestion_date, arrived_at FROM raw_bookings
            UNION ALL SELECT 'raw_reviews', ingestion_date, arrived_at FROM raw_reviews
            UNION ALL SELECT 'raw_hosts', ingestion_date, arrived_at FROM raw_hosts
        ) deliveries (table_name, folder, arrived_at)
    )
    GROUP BY table_name, day
), calendars AS (
    SELECT name AS table_name, unnest(generate_series(
        coalesce((SELECT min(ingestion_date) FROM heard WHERE heard.table_name = name),
                 (SELECT min(ingestion_date) FROM heard)),
        (SELECT max(ingestion_date) FROM heard WHERE max_delay_days >= 0), INTERVAL 1 DAY
    ))::DATE AS ingestion_date
    FROM (VALUES ('raw_listings'), ('raw_bookings'), ('raw_reviews'), ('raw_hosts')) tables (name)
), days AS (
    SELECT * FROM heard
    UNION ALL
    SELECT *, 0, 0, NULL FROM calendars ANTI JOIN heard USING (table_name, ingestion_date)
), compared AS (
    SELECT this.*,
           (this.ingestion_date - max(earlier.ingestion_date) FILTER (earlier.delivered_rows > 0)
               - sign(this.delivered_rows))::INT AS silent_days,
           sum(if(this.ingestion_date - earlier.ingestion_date > 28, 0, earlier.delivered_rows))
               / least(this.ingestion_date - min(earlier.ingestion_date), 28) AS usual_rows
    FROM days this
    LEFT JOIN days earlier
        ON earlier.table_name = this.table_name AND earlier.ingestion_date < this.ingestion_date
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, CASE WHEN ingestion_date IS NULL THEN 'undated'
               WHEN delivered_rows = 0 THEN 'silent'
               WHEN silent_days > 0 THEN 'after_gap'
               WHEN delivered_rows < usual_rows / 2 THEN 'low'
               WHEN delivered_rows > usual_rows * 2 THEN 'high'
               ELSE 'usual' END AS finding
FROM compared
