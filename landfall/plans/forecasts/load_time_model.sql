SELECT run_id, line_no, object_id, duration_ms AS actual_ms
FROM attempts JOIN objects USING (bucket_name, object_key)
WHERE outcome = 'saved' AND started_at >= TIMESTAMP '2025-03-22'
