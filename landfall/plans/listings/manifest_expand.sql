SELECT manifest_id, object_id, count(*) AS entry_count, bool_or(o.object_key = e.object_key) AS is_listed, size_bytes
FROM entries e JOIN objects o USING (bucket_name)
WHERE is_visible AND bucket_name <> ''
  AND (o.object_key = e.object_key OR (e.object_key LIKE '%/' AND starts_with(o.object_key, e.object_key)))
GROUP BY ALL
