SELECT bucket_name, object_key, strftime(modified_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time_text
FROM objects WHERE is_visible
