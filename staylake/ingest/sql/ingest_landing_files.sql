SELECT path, entity, ingestion_date,
       CASE WHEN entity IS NULL THEN 'ignored' WHEN header IS NULL THEN 'empty'
            WHEN header <> declared THEN 'bad_header' ELSE 'loaded' END AS status,
       coalesce(loaded, 0) AS rows_loaded,
       len(body) - rows_loaded AS rows_rejected
FROM parsed_files
LEFT JOIN (SELECT path, count(*) AS loaded FROM loaded_records GROUP BY path) USING (path)
