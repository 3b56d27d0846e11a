SELECT path, entity, ingestion_date, list_transform(record, lambda field: nullif(field, '')) AS field
FROM (SELECT * EXCLUDE (body), unnest(body) AS record FROM parsed_files WHERE header = declared)
WHERE len(record) = len(declared)
