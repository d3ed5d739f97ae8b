SELECT DISTINCT bucket_name, object_key, event_time,
       if(event_time IS NULL, message_id, NULL) AS message_id, if(event_time IS NULL, ref_pos, NULL) AS ref_pos
FROM refs WHERE has_address
