SELECT c.*, cell_type, coalesce(cell_type, 'string') AS data_type,
       col_pos = min(col_pos) OVER (PARTITION BY object_id, lower(col_name)) AS is_first
FROM csv_columns c LEFT JOIN inferred_types USING (object_id, col_pos)
