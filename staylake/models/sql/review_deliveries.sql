SELECT * EXCLUDE (review_text, reviewed_at, ingestion_date, arrived_at),
       round(
           ((cleanliness::DOUBLE + communication::DOUBLE + location::DOUBLE + value::DOUBLE) / 4)
               ::VARCHAR::DECIMAL(38, 30),
           2
       )::DOUBLE AS avg_sub_rating,
       trim(review_text, ' ') AS review_text,
       {as_day reviewed_at} AS reviewed_at,
       {as_day ingestion_date} AS ingestion_date,
       arrived_at
FROM (
    SELECT * REPLACE (
        try_cast({as_numeral rating} AS DECIMAL(3, 1)) AS rating,
        try_cast({as_numeral cleanliness} AS DECIMAL(3, 1)) AS cleanliness,
        try_cast({as_numeral communication} AS DECIMAL(3, 1)) AS communication,
        try_cast({as_numeral location} AS DECIMAL(3, 1)) AS location,
        try_cast({as_numeral value} AS DECIMAL(3, 1)) AS value
    )
    FROM raw_reviews
    WHERE review_id IS NOT NULL
)
