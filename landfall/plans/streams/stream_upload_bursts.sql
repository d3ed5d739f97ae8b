WITH created AS (
    SELECT bucket_name, regexp_replace(object_key, '/?[^/]*$', '') AS folder, object_key, event_time,
           event_time - lag(event_time) OVER (PARTITION BY bucket_name, folder ORDER BY event_time) AS pause
    FROM event_records
    WHERE is_creation AND bucket_name <> '' AND object_key <> '' AND event_time IS NOT NULL
)
SELECT bucket_name, folder, min(event_time) AS burst_start, max(event_time) AS burst_end,
       count(*) AS uploads, count(DISTINCT object_key) AS distinct_keys
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
              OVER (PARTITION BY bucket_name, folder ORDER BY event_time) AS burst
    FROM created
)
GROUP BY bucket_name, folder, burst
