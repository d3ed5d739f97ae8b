SELECT feed, name AS col_name, sum(n)::BIGINT AS cell_count, sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
       count(cell) AS distinct_count, max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(n) FILTER (cell IS NOT NULL) AS top_count
FROM (
    SELECT feed, name, cell, count(*) AS n
    FROM cells JOIN csv_objects USING (object_id) WHERE NOT is_irregular GROUP BY ALL
)
GROUP BY ALL
