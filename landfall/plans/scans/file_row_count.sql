SELECT object_id, bucket_name, object_key, row_count FROM csv_files
