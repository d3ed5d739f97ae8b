SELECT message_id, ref_pos, bucket_name, object_key, key_format AS file_format,
       key_format = 'csv' AS csv_allowed,
       key_format IN ('csv', 'json', 'parquet') AS any_allowed,
       's3a://' || bucket_name || '/' || object_key AS read_uri
FROM refs WHERE has_address
