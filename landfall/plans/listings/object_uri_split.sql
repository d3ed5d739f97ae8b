SELECT *, 's3a://' || bucket_name || '/' || object_key AS read_uri FROM entries
