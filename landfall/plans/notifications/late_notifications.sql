SELECT message_id, ref_pos, bucket_name, event_time,
       max(event_time) OVER (PARTITION BY bucket_name ORDER BY epoch_us(sent_at)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen,
       (epoch_us(newest_seen) - epoch_us(event_time)) // 1000 AS behind_ms,
       coalesce(event_time < max(event_time) OVER (PARTITION BY bucket_name, object_key ORDER BY epoch_us(sent_at)
                                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                false) AS is_stale
FROM refs
WHERE has_address AND event_time IS NOT NULL
QUALIFY event_time < newest_seen - INTERVAL 10 MINUTES
