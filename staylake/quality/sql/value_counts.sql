SELECT '$1' AS table_name, column_name, text, count(*) AS occurrences
FROM (SELECT COLUMNS(*)::VARCHAR FROM $1)
UNPIVOT (text FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, text
