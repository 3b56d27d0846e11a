-- One column's changes among pairs of an earlier and a later row; the including statement has them.
SELECT '$1' AS column_name,
       count(*) FILTER (in_old AND in_new) AS keys_in_both,
       count(*) FILTER (in_old AND in_new AND earlier.$1 IS DISTINCT FROM later.$1) AS keys_changed,
       count(*) FILTER (NOT in_old) AS keys_added,
       count(*) FILTER (NOT in_new) AS keys_removed
FROM pairs
