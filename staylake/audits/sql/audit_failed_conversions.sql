WITH typed AS (
    SELECT table_name, kind, unnest(names) AS column_name
    FROM (
        VALUES ('raw_listings', 'price', ['price_usd']),
               ('raw_listings', 'whole', ['min_nights', 'max_nights', 'availability_365', 'review_count']),
               ('raw_listings', 'mean', ['rating']),
               ('raw_listings', 'day', ['created_at', 'ingestion_date']),
               ('raw_bookings', 'day', ['check_in', 'check_out', 'created_at', 'ingestion_date']),
               ('raw_bookings', 'whole', ['nights']),
               ('raw_bookings', 'price', ['total_price_usd']),
               ('raw_reviews', 'stars', ['rating', 'cleanliness', 'communication', 'location', 'value']),
               ('raw_reviews', 'day', ['reviewed_at', 'ingestion_date']),
               ('raw_hosts', 'day', ['host_since', 'ingestion_date']),
               ('raw_hosts', 'whole', ['total_listings']),
               ('raw_hosts', 'percent', ['response_rate', 'acceptance_rate'])
    ) declared (table_name, kind, names)
), judged AS (
    SELECT table_name, column_name, text, cells, text IS NOT NULL AND CASE kind
               WHEN 'day' THEN {as_day text} IS NULL
               WHEN 'whole' THEN try_cast({as_numeral text} AS DECIMAL(38, 0)) IS NULL
               WHEN 'price' THEN try_cast({as_numeral text} AS DECIMAL(10, 2)) IS NULL
               WHEN 'percent' THEN try_cast({as_numeral text} AS DECIMAL(5, 2)) IS NULL
               WHEN 'mean' THEN try_cast({as_numeral text} AS DECIMAL(4, 2)) IS NULL
               ELSE try_cast({as_numeral text} AS DECIMAL(3, 1)) IS NULL
           END AS fails
    FROM typed
    LEFT JOIN (SELECT *, count(*) AS cells FROM raw_cells GROUP BY ALL) USING (table_name, column_name)
)
SELECT table_name, column_name,
       coalesce(sum(cells) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(cells) FILTER (fails), 0)::BIGINT AS failed_rows,
       coalesce(sum(cells) FILTER (text IS NOT NULL AND NOT fails), 0)::BIGINT AS converted_rows,
       first(text ORDER BY cells DESC, text) FILTER (fails) AS commonest_failure
FROM judged
GROUP BY ALL
