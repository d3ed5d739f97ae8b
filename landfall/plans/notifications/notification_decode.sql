SELECT message_id, bucket_name, object_key, text AS event_time_text, event_time FROM members WHERE position IS NULL
