SELECT uri, listed.bucket_name, listed.object_key,
       CASE WHEN NOT is_accepted THEN 'rejected' WHEN object_id IS NULL THEN 'failed' ELSE 'loaded' END AS status,
       row_count, len(names)::INT AS column_count, if(object_id IS NULL, NULL, coalesce(filled, 0)) AS filled_cells
FROM (
    SELECT DISTINCT uri, bucket_name, object_key,
           coalesce(bucket_name <> '' AND regexp_matches(object_key, '(?i)(^|[./])csv$'), false) AS is_accepted
    FROM entries WHERE uri IS NOT NULL
) listed
LEFT JOIN csv_files f ON is_accepted AND f.bucket_name = listed.bucket_name AND f.object_key = listed.object_key
LEFT JOIN (SELECT object_id, count(cell) AS filled FROM cells GROUP BY ALL) USING (object_id)
