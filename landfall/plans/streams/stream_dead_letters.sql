SELECT message_id, sent_at,
       CASE WHEN kind <> 'records' THEN kind WHEN records IS NULL THEN 'not_a_list'
            ELSE 'incomplete_record' END AS reason,
       bad_pos, deliveries, body
FROM messages WHERE kind <> 'flat' AND (records IS NULL OR bad_pos IS NOT NULL)
