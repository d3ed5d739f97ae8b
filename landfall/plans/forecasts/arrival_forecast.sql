SELECT hours.bucket_name, hour_start, count(object_id) AS actual
FROM (
    SELECT DISTINCT bucket_name,
           unnest(range(TIMESTAMP '2025-03-22', TIMESTAMP '2025-03-29', INTERVAL 1 HOUR)) AS hour_start
    FROM objects WHERE modified_at >= TIMESTAMP '2025-03-01' AND modified_at < TIMESTAMP '2025-03-22'
) hours
LEFT JOIN objects ON objects.bucket_name = hours.bucket_name AND date_trunc('hour', modified_at) = hour_start
GROUP BY ALL
