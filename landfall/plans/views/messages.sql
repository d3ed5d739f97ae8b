-- Each message once, with the last of each top-level member that it repeats.
SELECT *, json_type(document) AS json_kind,
       list_reverse(json_keys(document)) AS names,
       list_reverse(json_extract(document, '$.*')) AS members,
       members[list_position(names, 'bucket')] AS bucket,
       members[list_position(names, 'key')] AS key,
       members[list_position(names, 'eventTime')] AS time,
       members[list_position(names, 'Records')] AS record_list,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN list_has_all(names, ['bucket', 'key']) THEN 'flat'
            WHEN list_contains(names, 'Records') THEN 'records'
            ELSE 'unrecognized' END AS kind,
       if(kind = 'records' AND json_type(record_list) = 'ARRAY', json_extract(record_list, '$[*]'), NULL) AS records,
       (list_position([json_exists(r, '$.s3.bucket.name') AND json_exists(r, '$.s3.object.key') FOR r IN records],
                      false) - 1)::INT AS bad_pos
FROM (
    SELECT message_id, make_timestamp(epoch_us(sent_at)) AS sent_at, body, count(*) AS deliveries,
           CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM queue_messages GROUP BY message_id, sent_at, body
)
