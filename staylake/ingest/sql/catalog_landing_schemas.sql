SELECT entity, joined AS header, count(*) AS files, count(DISTINCT ingestion_date) AS folders,
       min(ingestion_date) AS first_folder, max(ingestion_date) AS last_folder,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns,
       matches_schema
FROM (
    SELECT entity, ingestion_date, array_to_string(header, ',') AS joined,
           list_filter(declared, lambda name: NOT list_contains(header, name)) AS missing,
           list_filter(header, lambda name: NOT list_contains(declared, name)) AS extra,
           header = declared AS matches_schema
    FROM parsed_files
    WHERE header IS NOT NULL
)
GROUP BY ALL
