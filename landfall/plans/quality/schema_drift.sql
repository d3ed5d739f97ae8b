WITH pairs AS (
    SELECT object_id AS later_id,
           lag(object_id) OVER (PARTITION BY bucket_name, folder ORDER BY modified_at, object_id) AS previous_id
    FROM csv_files WHERE row_count > 0
    QUALIFY previous_id IS NOT NULL
), compared AS (
    SELECT later_id, lower(col_name) AS name, previous_id,
           max(data_type) FILTER (object_id = previous_id) AS old_type,
           max(data_type) FILTER (object_id = later_id) AS new_type,
           max(col_pos) FILTER (object_id = previous_id) AS old_pos,
           max(col_pos) FILTER (object_id = later_id) AS new_pos
    FROM pairs JOIN typed_columns ON object_id IN (later_id, previous_id)
    WHERE is_first GROUP BY ALL
)
SELECT later_id AS object_id, name AS col_name, previous_id,
       CASE WHEN old_pos IS NULL THEN 'added' WHEN new_pos IS NULL THEN 'removed'
            WHEN old_type <> new_type THEN 'retyped' WHEN old_pos <> new_pos THEN 'moved' END AS change_kind,
       old_type, new_type, old_pos, new_pos
FROM compared WHERE change_kind IS NOT NULL
