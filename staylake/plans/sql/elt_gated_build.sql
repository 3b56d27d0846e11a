WITH RECURSIVE inputs AS (
    SELECT table_name, unnest(sources) AS source
    FROM (
        VALUES ('stg_listings', ['raw_listings']),
               ('stg_hosts', ['raw_hosts']),
               ('stg_bookings', ['raw_bookings', 'stg_listings']),
               ('stg_reviews', ['raw_reviews', 'stg_listings']),
               ('int_bookings_enriched', ['stg_bookings', 'stg_listings', 'stg_hosts']),
               ('int_listings_with_metrics', ['stg_listings', 'stg_bookings', 'stg_reviews']),
               ('mart_listings', ['int_listings_with_metrics', 'stg_hosts']),
               ('mart_revenue', ['int_bookings_enriched', 'stg_listings']),
               ('mart_host_performance', ['stg_hosts', 'int_bookings_enriched', 'stg_reviews'])
    ) declared (table_name, sources)
), upstream AS (
    SELECT * FROM inputs
    UNION
    SELECT upstream.table_name, inputs.source
    FROM upstream JOIN inputs ON inputs.table_name = upstream.source
), tested AS (
    SELECT allowed_pct, table_name, row_count,
           count(*) FILTER (failures * 100 > allowed_pct * row_count) AS blocking_tests
    FROM (SELECT *, unnest([0, 10]) AS allowed_pct FROM table_sizes)
    LEFT JOIN data_test_suite USING (table_name)
    WHERE table_name NOT LIKE 'snap%'
    GROUP BY ALL
), skipped AS (
    SELECT DISTINCT allowed_pct, upstream.table_name
    FROM upstream JOIN tested ON tested.table_name = upstream.source
    WHERE blocking_tests > 0
)
SELECT allowed_pct, table_name, if(blocking_tests > 0, 'failed', 'passed') AS status,
       row_count, blocking_tests
FROM tested ANTI JOIN skipped USING (allowed_pct, table_name)
UNION ALL
SELECT allowed_pct, table_name, 'skipped', NULL, NULL FROM skipped
