-- Every CSV object with its header, its lower-cased column names and its number of data lines.
SELECT o.*, header, coalesce(names, []) AS names, coalesce(row_count, 0) AS row_count
FROM csv_objects o
LEFT JOIN (
    SELECT object_id, arg_min(text, rank) AS header, max(rank) AS row_count FROM filled_lines GROUP BY ALL
) USING (object_id)
LEFT JOIN (
    SELECT object_id, list(lower(col_name) ORDER BY col_pos) AS names FROM csv_columns GROUP BY ALL
) USING (object_id)
