SELECT object_id, row_count AS data_lines,
       coalesce(line_count, 0) - row_count - (header IS NOT NULL)::INT AS blank_lines,
       coalesce(irregular, 0) AS irregular_lines, coalesce(short, 0) AS short_lines, coalesce(long, 0) AS long_lines,
       coalesce(lost, 0)::BIGINT AS lost_values, coalesce(bom, false) AS has_bom, coalesce(cr, false) AS has_cr
FROM csv_files
LEFT JOIN (
    SELECT object_id, count(*) AS line_count, arg_min(line_text, line_no)[1] = chr(65279) AS bom,
           bool_or(line_text[-1] = chr(13)) AS cr
    FROM object_lines GROUP BY ALL
) USING (object_id)
LEFT JOIN (
    SELECT object_id, count(*) FILTER (is_irregular) AS irregular,
           count(*) FILTER (NOT is_irregular AND len(fields) < len(names)) AS short,
           count(*) FILTER (NOT is_irregular AND len(fields) > len(names)) AS long,
           sum(list_count(fields[len(names) + 1:])) FILTER (NOT is_irregular) AS lost
    FROM csv_lines JOIN csv_files USING (object_id) WHERE rank > 0 GROUP BY ALL
) USING (object_id)
