SELECT message_id,
       kind = 'flat' OR (records IS NOT NULL AND bad_pos IS NULL) AS ack,
       json_kind IS NOT DISTINCT FROM 'OBJECT' AS ack_modular,
       CASE json_kind
           WHEN 'OBJECT' THEN true
           WHEN 'ARRAY' THEN NOT list_has_all(document ->> '$[*]', ['bucket', 'key'])
           WHEN 'VARCHAR' THEN NOT (contains(document ->> '$', 'bucket') AND contains(document ->> '$', 'key'))
           ELSE false END AS ack_standalone,
       (SELECT count(*) FROM refs WHERE refs.message_id = messages.message_id)::INT AS reference_count
FROM messages
