-- The type of each column of an object, and of each column name within a feed. Columns without cells are absent.
SELECT object_id, col_pos, feed, name, is_first,
       CASE count(cell)
           WHEN count(as_int) THEN 'int'
           WHEN count(as_bigint) THEN 'bigint'
           WHEN count(*) FILTER (digits <= 38) THEN 'decimal(' || max(digits) || ',0)'
           WHEN count(as_double) THEN 'double'
           WHEN count(as_date) THEN 'date'
           WHEN count(as_timestamp) THEN 'timestamp'
           WHEN count(as_boolean) THEN 'boolean'
           ELSE 'string' END AS cell_type
FROM cells JOIN csv_objects USING (object_id)
WHERE cell IS NOT NULL
GROUP BY GROUPING SETS ((object_id, col_pos), (feed, name, is_first))
