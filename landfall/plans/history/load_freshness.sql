SELECT object_id, bucket_name, object_key,
       CASE WHEN bool_or(outcome = 'saved' AND started_at >= modified_at) THEN 'fresh'
            WHEN bool_or(outcome = 'saved') THEN 'stale'
            WHEN count(outcome) > 0 THEN 'failing'
            ELSE 'untried' END AS state,
       min(epoch_us(started_at) + duration_ms * 1000 - epoch_us(modified_at))
           FILTER (outcome = 'saved' AND started_at >= modified_at) // 1000 AS lag_ms,
       greatest(count(*) FILTER (outcome = 'saved' AND started_at >= modified_at) - 1, 0) AS redundant_loads
FROM csv_objects LEFT JOIN attempts USING (bucket_name, object_key)
GROUP BY object_id, bucket_name, object_key
