SELECT bucket_name, object_key, event_time AS changed_at, is_removal AS is_deleted,
       if(is_removal, NULL, size) AS size_bytes, count(*) OVER (PARTITION BY bucket_name, object_key) AS change_count
FROM event_records
WHERE (is_creation OR is_removal) AND bucket_name <> '' AND object_key <> '' AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bucket_name, object_key ORDER BY event_time DESC, is_removal DESC, event_id DESC, record_pos DESC) = 1
