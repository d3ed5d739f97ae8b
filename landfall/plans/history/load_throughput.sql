SELECT * EXCLUDE (durations), durations[(saved + 1) // 2] AS p50_ms, durations[(saved * 19 + 19) // 20] AS p95_ms
FROM (
    SELECT bucket_name, started_at::DATE AS load_day,
           count(*) FILTER (outcome = 'saved') AS saved,
           count(*) FILTER (outcome = 'failed') AS failed,
           count(*) FILTER (outcome = 'interrupted') AS interrupted,
           coalesce(sum(size_bytes) FILTER (outcome = 'saved'), 0)::BIGINT AS saved_bytes,
           list(duration_ms ORDER BY duration_ms) FILTER (outcome = 'saved') AS durations
    FROM attempts LEFT JOIN objects USING (bucket_name, object_key)
    WHERE bucket_name IS NOT NULL GROUP BY ALL
)
