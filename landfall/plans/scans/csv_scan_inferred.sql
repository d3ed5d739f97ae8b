SELECT object_id, col_pos, data_type, count(cell) AS value_count,
       min(as_double) FILTER (data_type <> 'string') AS min_number,
       max(as_double) FILTER (data_type <> 'string') AS max_number,
       min(as_timestamp) FILTER (data_type <> 'string') AS min_time,
       max(as_timestamp) FILTER (data_type <> 'string') AS max_time,
       if(data_type = 'boolean', count(*) FILTER (as_boolean), NULL) AS true_count
FROM typed_columns LEFT JOIN cells USING (object_id, col_pos)
GROUP BY object_id, col_pos, data_type
