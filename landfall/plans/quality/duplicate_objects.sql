SELECT object_id, first(object_id) OVER (PARTITION BY content ORDER BY modified_at, object_id) AS original_id,
       count(*) OVER (PARTITION BY content) AS group_size, row_count
FROM csv_files
JOIN (SELECT object_id, list(text ORDER BY rank) AS content FROM filled_lines GROUP BY ALL) USING (object_id)
WHERE row_count > 0
QUALIFY group_size > 1
