WITH marks AS (
    SELECT arrival_date, (
               SELECT max(ingestion_date) FROM booking_deliveries WHERE arrived_at < arrival_date
           ) AS high_water_mark
    FROM (SELECT DISTINCT arrived_at::DATE AS arrival_date FROM booking_deliveries)
)
SELECT booking_id, arrival_date, ingestion_date, high_water_mark, total_price_usd,
       CASE WHEN high_water_mark IS NULL THEN NULL
            WHEN ingestion_date IS NULL THEN 'no_date'
            WHEN ingestion_date = high_water_mark THEN 'same_day'
            WHEN ingestion_date < high_water_mark THEN 'late' END AS reason,
       bool_and(reason IS NOT NULL) OVER (PARTITION BY booking_id) AS is_lost
FROM booking_deliveries
JOIN marks ON arrival_date = arrived_at::DATE
QUALIFY reason IS NOT NULL
