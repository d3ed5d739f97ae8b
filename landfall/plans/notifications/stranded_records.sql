SELECT event_id, record_pos, blocker_pos, bucket_name, object_key,
       EXISTS (SELECT 1 FROM refs WHERE refs.bucket_name = r.bucket_name AND refs.object_key = r.object_key)
           AS reached_queue
FROM event_records r
WHERE NOT is_forwarded AND bucket_name <> '' AND object_key <> ''
