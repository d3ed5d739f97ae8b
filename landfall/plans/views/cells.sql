-- Every cell of every data line, with its value under each type that it fits.
SELECT object_id, line_no, is_irregular, col_pos, lower(col_name) AS name, is_first, fields[col_pos + 1] AS cell,
       if(regexp_full_match(cell, '[+-]?\d+'), length(ltrim(cell, '+-')), NULL) AS digits,
       if(digits > 0, try_cast(cell AS INT), NULL) AS as_int,
       if(digits > 0, try_cast(cell AS BIGINT), NULL) AS as_bigint,
       if(regexp_full_match(cell, '[+-]?\d+(\.\d\d?)?'), try_cast(cell AS DECIMAL(12, 2)), NULL) AS as_money,
       if(regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'), try_cast(cell AS DOUBLE), NULL) AS as_double,
       if(regexp_full_match(cell, '\d{4}-\d\d-\d\d'), try_cast(cell AS DATE), NULL) AS as_date,
       if(regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'),
          if(regexp_matches(cell, '[+-]\d\d:\d\d$'),
             make_timestamp(epoch_us(try_cast(cell AS TIMESTAMPTZ))), try_cast(cell AS TIMESTAMP)),
          NULL) AS as_timestamp,
       CASE lower(cell) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean
FROM csv_lines
JOIN (
    SELECT *, col_pos = min(col_pos) OVER (PARTITION BY object_id, lower(col_name)) AS is_first FROM csv_columns
) USING (object_id)
WHERE rank > 0
