SELECT object_id, '_c' || col_pos AS col_name, count(*) AS row_count, count(fields[col_pos + 1]) AS value_count,
       max(fields[col_pos + 1]) FILTER (rank = 0) AS first_value
FROM csv_columns JOIN csv_lines USING (object_id)
GROUP BY object_id, col_pos
