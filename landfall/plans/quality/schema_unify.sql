SELECT feed, name AS col_name, coalesce(cell_type, 'string') AS unified_type, seen_types, object_count,
       object_count = (SELECT count(header) FROM csv_files WHERE csv_files.feed = seen.feed) AS in_all_objects
FROM (
    SELECT feed, lower(col_name) AS name, is_first, count(*) AS object_count,
           list_sort(list_distinct(list(cell_type))) AS seen_types
    FROM typed_columns JOIN csv_objects USING (object_id)
    WHERE is_first GROUP BY ALL
) seen
LEFT JOIN inferred_types USING (feed, name, is_first)
