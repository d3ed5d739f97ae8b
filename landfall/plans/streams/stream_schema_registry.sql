SELECT feed, layout, (row_number() OVER (PARTITION BY feed ORDER BY min(sent_at), layout))::INT AS version_no,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen, count(DISTINCT object_id) AS object_count
FROM refs
JOIN (SELECT *, array_to_string(names, ',') AS layout FROM csv_files) USING (bucket_name, object_key)
WHERE header IS NOT NULL
GROUP BY feed, layout
