SELECT event_id, if(count(record_pos) = len(records), 200, 500) AS status_code, count(record_pos)::INT AS sent_count,
       coalesce(list(object_key ORDER BY record_pos) FILTER (record_pos IS NOT NULL), []) AS sent_keys
FROM event_payloads LEFT JOIN (SELECT * FROM event_records WHERE is_forwarded) USING (event_id)
GROUP BY event_id, len(records)
