-- The non-blank lines of CSV objects, split into fields.
SELECT l.*,
       [nullif(if(regexp_full_match(token, '(?s),".*",'), token[3:-3], token[2:-2]).replace(',,', ','), '')
        FOR token IN regexp_extract_all(
            ',' || replace(text, ',', ',,') || ',', '(?s),".*?",|,".*|,[^,]*,')] AS fields,
       NOT regexp_full_match(text, '("[^"\\]*"|[^",\\]*)(,("[^"\\]*"|[^",\\]*))*') AS is_irregular
FROM filled_lines l SEMI JOIN csv_objects USING (object_id)
