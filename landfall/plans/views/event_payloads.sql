-- Each event once, with its records if it has an array of them.
SELECT event_id, make_timestamp(epoch_us(received_at)) AS received_at,
       CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload, '$.Records') = 'ARRAY' THEN json_extract(payload, '$.Records[*]') END AS records
FROM (SELECT DISTINCT * FROM storage_events)
