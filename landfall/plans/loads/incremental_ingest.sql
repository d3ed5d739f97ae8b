SELECT object_id,
       CASE WHEN modified_at < TIMESTAMP '2025-03-08' THEN 1
            WHEN modified_at < TIMESTAMP '2025-03-15' THEN 2
            WHEN modified_at < TIMESTAMP '2025-03-22' THEN 3
            ELSE 4 END AS run_no,
       file_name AS source_file, row_count
FROM csv_files
