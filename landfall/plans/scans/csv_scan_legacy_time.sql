SELECT object_id, col_pos, col_name, if(stays_text, 'string', inferred) AS data_type, stays_text,
       if(data_type = 'timestamp', earliest, NULL) AS min_time,
       if(data_type = 'timestamp', latest, NULL) AS max_time,
       if(stays_text, least_text, NULL) AS min_text
FROM (
    SELECT object_id, col_pos, col_name, data_type AS inferred,
           min(as_timestamp) AS earliest, max(as_timestamp) AS latest, min(cell) AS least_text,
           data_type IN ('date', 'timestamp') AND NOT bool_and(regexp_matches(cell, 'T.*\.\d{3}[Z+-]')) AS stays_text
    FROM typed_columns LEFT JOIN cells USING (object_id, col_pos)
    GROUP BY object_id, col_pos, col_name, data_type
)
