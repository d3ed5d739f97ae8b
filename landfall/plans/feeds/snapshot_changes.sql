WITH snapshots AS (
    SELECT object_id,
           lag(object_id) OVER (PARTITION BY bucket_name, folder ORDER BY modified_at, object_id) AS previous_id
    FROM csv_files WHERE feed = 'stock' AND row_count > 0
), levels AS (
    SELECT object_id, max(cell) FILTER (name = 'sku') AS sku, max(as_int) FILTER (name = 'on_hand') AS on_hand
    FROM cells SEMI JOIN snapshots USING (object_id)
    WHERE is_first GROUP BY object_id, line_no
    QUALIFY sku IS NOT NULL AND line_no = max(line_no) OVER (PARTITION BY object_id, sku)
), earlier AS (
    SELECT s.object_id, sku, on_hand FROM snapshots s JOIN levels ON levels.object_id = previous_id
)
SELECT object_id, sku,
       CASE WHEN earlier.sku IS NULL THEN 'insert' WHEN levels.sku IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       earlier.on_hand AS old_on_hand, levels.on_hand AS new_on_hand
FROM earlier FULL JOIN levels USING (object_id, sku)
WHERE change_kind <> 'update' OR old_on_hand IS DISTINCT FROM new_on_hand
