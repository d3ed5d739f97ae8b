SELECT object_id,
       own || [name FOR name IN ['_processing_timestamp', '_source_file'] IF NOT list_contains(own, name)]
           AS column_names,
       TIMESTAMP '2025-04-01' AS _processing_timestamp, file_name AS _source_file, row_count
FROM csv_files JOIN (
    SELECT object_id,
           list(if(lower(col_name) IN ('_processing_timestamp', '_source_file'), lower(col_name), col_name)
                ORDER BY col_pos) AS own
    FROM csv_columns GROUP BY ALL
) USING (object_id)
WHERE row_count > 0
