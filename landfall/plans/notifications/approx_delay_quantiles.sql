-- The exact figures, and the sorted delays whose quantiles the job estimates.
SELECT bucket_name, count(*) AS reference_count, max(delay) AS max_ms, list(delay ORDER BY delay) AS delays
FROM (SELECT *, floor((epoch_us(sent_at) - epoch_us(event_time)) / 1000)::BIGINT AS delay FROM refs)
WHERE bucket_name <> '' AND event_time IS NOT NULL
GROUP BY ALL
