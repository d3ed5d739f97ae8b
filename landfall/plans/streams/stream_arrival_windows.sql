SELECT bucket_name, date_trunc('hour', event_time) AS window_start,
       count(*) FILTER (is_creation) AS creations, count(*) FILTER (is_removal) AS removals,
       coalesce(sum(size) FILTER (is_creation), 0)::BIGINT AS created_bytes
FROM event_records
WHERE (is_creation OR is_removal) AND bucket_name <> '' AND event_time IS NOT NULL
GROUP BY ALL
