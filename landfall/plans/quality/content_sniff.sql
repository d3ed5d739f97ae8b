SELECT object_id, file_format, content_kind,
       CASE file_format
           WHEN 'csv' THEN content_kind NOT IN ('comma', 'plain', 'empty')
           WHEN 'json' THEN content_kind NOT IN ('json', 'empty')
           WHEN 'parquet' THEN content_kind <> 'parquet'
           WHEN 'gz' THEN content_kind <> 'gzip'
           ELSE false END AS is_mismatch
FROM (
    SELECT object_id, file_format, [len(string_split(text, mark)) FOR mark IN [',', ';', chr(9), '|']] AS pieces,
           CASE WHEN hex(raw_bytes) LIKE '1F8B%' THEN 'gzip'
                WHEN starts_with(hex(raw_bytes), hex('PAR1')) AND ends_with(hex(raw_bytes), hex('PAR1')) THEN 'parquet'
                WHEN raw_bytes IS NOT NULL THEN 'binary'
                WHEN text IS NULL THEN 'empty'
                WHEN text[1] = '{' THEN 'json'
                WHEN list_max(pieces) = 1 THEN 'plain'
                ELSE ['comma', 'semicolon', 'tab', 'pipe'][list_position(pieces, list_max(pieces))] END AS content_kind
    FROM objects
    LEFT JOIN object_blobs USING (object_id)
    LEFT JOIN (SELECT object_id, text FROM filled_lines WHERE rank = 0) USING (object_id)
    WHERE is_visible
)
