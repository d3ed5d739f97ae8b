WITH faults AS (
    SELECT l.object_id, l.line_no,
           first(d.col_name ORDER BY d.col_pos, d.col_name) FILTER (cell IS NOT NULL AND CASE col_type
               WHEN 'int' THEN as_int IS NULL
               WHEN 'bigint' THEN as_bigint IS NULL
               WHEN 'decimal(' || width || ',' || scale || ')' THEN NOT regexp_full_match(cell, '[+-]?\d+(\.\d+)?')
                   OR length(ltrim(split_part(cell, '.', 1), '+-0')) > width - scale
                   OR length(split_part(cell, '.', 2)) > scale
               WHEN 'double' THEN as_double IS NULL
               WHEN 'date' THEN as_date IS NULL
               WHEN 'timestamp' THEN as_timestamp IS NULL
               WHEN 'boolean' THEN as_boolean IS NULL END) AS bad,
           first(d.col_name ORDER BY d.col_pos, d.col_name) FILTER (is_required AND cell IS NULL) AS missing
    FROM csv_lines l
    JOIN csv_objects USING (object_id)
    JOIN (
        SELECT *, try_cast(regexp_extract(col_type, '(\d+),', 1) AS INT) AS width,
               try_cast(regexp_extract(col_type, ',(\d+)', 1) AS INT) AS scale
        FROM feed_columns
    ) d USING (feed)
    LEFT JOIN (SELECT * FROM cells WHERE is_first) c
      ON c.object_id = l.object_id AND c.line_no = l.line_no AND c.name = lower(d.col_name)
    WHERE rank > 0
    GROUP BY ALL
)
SELECT object_id, line_no, feed,
       CASE WHEN is_irregular THEN 'quoting' WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN bad IS NOT NULL THEN 'bad_value' WHEN missing IS NOT NULL THEN 'missing_value' END AS reason,
       CASE reason WHEN 'bad_value' THEN bad WHEN 'missing_value' THEN missing END AS col_name,
       line_text
FROM faults JOIN csv_lines USING (object_id, line_no) JOIN csv_files USING (object_id)
WHERE reason IS NOT NULL
