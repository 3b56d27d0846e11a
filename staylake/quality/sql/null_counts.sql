SELECT '$1' AS table_name, column_name, total_rows, total_rows - filled AS null_rows
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM $1)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
