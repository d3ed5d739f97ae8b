-- The non-blank lines of every object as they are read. The header has rank 0.
SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY line_no) - 1 AS rank
FROM (
    SELECT *, regexp_replace(if(is_start AND line_text[1] = chr(65279), line_text[2:], line_text), '\r$', '') AS text
    FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY object_id) AS is_start FROM object_lines)
)
WHERE NOT regexp_full_match(text, ' *')
