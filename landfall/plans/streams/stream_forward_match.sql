SELECT event_id, record_pos, count(sent_at) AS match_count,
       CASE count(sent_at) WHEN 0 THEN 'missing' WHEN 1 THEN 'delivered' ELSE 'doubled' END AS verdict,
       min(epoch_us(sent_at) - epoch_us(received_at)) // 1000 AS delay_ms
FROM event_records r
LEFT JOIN refs ON refs.bucket_name = r.bucket_name AND refs.object_key = r.object_key
              AND refs.event_time = r.event_time AND sent_at BETWEEN received_at AND received_at + INTERVAL 15 MINUTES
WHERE is_forwarded AND r.bucket_name IS NOT NULL AND r.object_key IS NOT NULL AND r.event_time IS NOT NULL
GROUP BY event_id, record_pos
