-- The non-blank lines of JSON files, with the document of those that are objects.
SELECT object_id, feed, line_no, text,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS document
FROM filled_lines JOIN objects USING (object_id)
WHERE is_visible AND file_format = 'json'
