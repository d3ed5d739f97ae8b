SELECT object_id, bucket_name, object_key, row_count FROM csv_files ANTI JOIN refs USING (bucket_name, object_key)
