-- The object references of all messages.
SELECT message_id, sent_at, coalesce(position, 0) AS ref_pos, bucket_name, object_key, event_time,
       coalesce(bucket_name <> '' AND object_key <> '', false) AS has_address,
       lower(regexp_extract(object_key, '[^./]*$')) AS key_format
FROM members WHERE kind = 'flat' OR position IS NOT NULL
