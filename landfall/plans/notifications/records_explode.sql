SELECT event_id, record_pos, bucket_name, object_key, text AS event_time_text, event_name, is_complete
FROM event_records
