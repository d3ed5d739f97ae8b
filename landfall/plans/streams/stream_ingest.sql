SELECT message_id, ref_pos, refs.bucket_name, refs.object_key,
       CASE WHEN NOT has_address OR key_format <> 'csv' THEN 'rejected'
            WHEN object_id IS NULL THEN 'failed' ELSE 'loaded' END AS status,
       row_count, len(names)::INT AS column_count, file_name AS source_file
FROM refs LEFT JOIN csv_files f ON has_address AND f.bucket_name = refs.bucket_name AND f.object_key = refs.object_key
