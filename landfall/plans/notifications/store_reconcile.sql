SELECT bucket_name, object_key,
       CASE WHEN object_id IS NULL THEN 'missing' WHEN count(message_id) = 0 THEN 'unannounced'
            ELSE 'matched' END AS finding,
       object_id, count(message_id) AS reference_count, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM objects FULL JOIN (SELECT * FROM refs WHERE has_address) USING (bucket_name, object_key)
GROUP BY bucket_name, object_key, object_id
