-- The named columns of every CSV object.
SELECT object_id, col_pos,
       CASE WHEN field IS NULL THEN '_c' || col_pos
            WHEN count(*) OVER (PARTITION BY object_id, lower(field)) > 1 THEN field || col_pos
            ELSE field END AS col_name
FROM (
    SELECT object_id, unnest(fields) AS field, (generate_subscripts(fields, 1) - 1)::INT AS col_pos
    FROM csv_lines WHERE rank = 0
)
