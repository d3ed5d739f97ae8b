SELECT *, min(record_pos) FILTER (NOT is_complete) OVER (PARTITION BY event_id) AS blocker_pos,
       coalesce(record_pos < blocker_pos, true) AS is_forwarded
FROM (
    SELECT event_id, received_at, (n - 1)::INT AS record_pos,
           if(json_type(r, '$.s3.bucket.name') = 'VARCHAR', r ->> '$.s3.bucket.name', NULL) AS bucket_name,
           if(json_type(r, '$.s3.object.key') = 'VARCHAR', r ->> '$.s3.object.key', NULL) AS object_key,
           if(json_type(r, '$.s3.object.size') LIKE '%BIGINT',
              try_cast(r ->> '$.s3.object.size' AS BIGINT), NULL) AS size,
           if(json_type(r, '$.eventName') = 'VARCHAR', r ->> '$.eventName', NULL) AS event_name,
           if(json_type(r, '$.eventTime') = 'VARCHAR', r ->> '$.eventTime', NULL) AS text,
           if(regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'),
              if(regexp_matches(text, '[+-]\d\d:\d\d$'),
                 make_timestamp(epoch_us(try_cast(text AS TIMESTAMPTZ))), try_cast(text AS TIMESTAMP)),
              NULL) AS event_time,
           event_name LIKE 'ObjectCreated:%' AS is_creation,
           event_name LIKE 'ObjectRemoved:%' AS is_removal,
           list_bool_and(json_exists(r, ['$.s3.bucket.name', '$.s3.object.key', '$.eventTime'])) AS is_complete
    FROM (SELECT *, unnest(records) AS r, generate_subscripts(records, 1) AS n FROM event_payloads)
)
