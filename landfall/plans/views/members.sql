-- The top-level members of each message, without a position, and those of its usable records.
SELECT message_id, sent_at, kind, position::INT AS position,
       if(json_type(bucket) = 'VARCHAR', bucket ->> '$', NULL) AS bucket_name,
       if(json_type(key) = 'VARCHAR', key ->> '$', NULL) AS object_key,
       if(json_type(time) = 'VARCHAR', time ->> '$', NULL) AS text,
       if(regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'),
          if(regexp_matches(text, '[+-]\d\d:\d\d$'),
             make_timestamp(epoch_us(try_cast(text AS TIMESTAMPTZ))), try_cast(text AS TIMESTAMP)),
          NULL) AS event_time
FROM (
    SELECT message_id, sent_at, kind, NULL AS position, bucket, key, time FROM messages
    UNION ALL
    SELECT message_id, sent_at, kind, n - 1, r -> '$.s3.bucket.name', r -> '$.s3.object.key', r -> '$.eventTime'
    FROM (SELECT *, unnest(records) AS r, generate_subscripts(records, 1) AS n FROM messages)
    WHERE bad_pos IS NULL OR n <= bad_pos
)
