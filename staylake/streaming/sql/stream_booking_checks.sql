SELECT arrived_at::DATE AS arrival_date,
       count(*) AS rows_arrived,
       count(*) FILTER (NOT staged) AS rows_dropped,
       count(*) FILTER (staged AND orphan) AS orphans,
       count(*) FILTER (staged AND bad_dates) AS bad_dates,
       count(*) FILTER (staged AND bad_status) AS bad_status,
       count(*) FILTER (staged AND bad_revenue) AS bad_revenue,
       count(*) FILTER (staged AND ingestion_date < arrived_at::DATE) AS late_rows
FROM (SELECT *, booking_id || listing_id IS NOT NULL AS staged FROM booking_faults)
GROUP BY ALL
