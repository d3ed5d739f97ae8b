SELECT object_id, col_pos, col_name, data_type,
       count(*) AS value_count,
       count(*) FILTER (loss = 'zeros') AS lost_zeros,
       count(*) FILTER (loss = 'digits') AS lost_digits,
       count(*) FILTER (loss = 'offset') AS lost_offsets,
       min(cell) FILTER (loss IS NOT NULL) AS example
FROM (
    SELECT object_id, col_pos, col_name, data_type, cell,
           length(trim(regexp_replace(cell, '[eE].*|[^0-9]', '', 'g'), '0')) AS significant_digits,
           CASE WHEN data_type = 'string' THEN NULL
                WHEN as_double IS NOT NULL AND regexp_matches(cell, '^[+-]?0\d') THEN 'zeros'
                WHEN data_type = 'double' AND significant_digits > 15 THEN 'digits'
                WHEN regexp_matches(cell, '[+-]\d\d:\d\d$') AND cell NOT LIKE '%00:00' THEN 'offset' END AS loss
    FROM cells JOIN typed_columns USING (object_id, col_pos)
    WHERE cell IS NOT NULL
)
GROUP BY object_id, col_pos, col_name, data_type
HAVING count(loss) > 0
