SELECT '$1' AS table_name, column_name, text
FROM (SELECT * EXCLUDE (arrived_at) FROM $1)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
