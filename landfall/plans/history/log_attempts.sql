SELECT run_id, line_no, bucket_name, object_key, started_at, outcome, duration_ms, output_path, error_message
FROM attempts
