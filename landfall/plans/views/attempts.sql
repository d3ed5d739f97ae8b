-- The loads that the logs show, each ended by the next start, success or failure of its run.
SELECT run_id, line_no, logged_at AS started_at,
       string_split(message, '/')[3] AS bucket_name,
       if(bucket_name IS NULL, NULL, coalesce(array_to_string(string_split(message, '/')[4:], '/'), '')) AS object_key,
       CASE ending[1] WHEN 'F' THEN 'saved' WHEN 'E' THEN 'failed' ELSE 'interrupted' END AS outcome,
       if(outcome <> 'interrupted', epoch_ms(ended_at) - epoch_ms(logged_at), NULL) AS duration_ms,
       if(outcome = 'saved', regexp_replace(ending, '^[^:]*: ', ''), NULL) AS output_path,
       if(outcome = 'failed', ending, NULL) AS error_message
FROM (
    SELECT *, lead(message) OVER run AS ending, lead(logged_at) OVER run AS ended_at
    FROM (
        SELECT run_id, line_no, try_strptime(line_text[2:24], '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
               regexp_extract(line_text, '(?s)^\[.{23}\] \t[^\t]* \t[^\t]* \t[^\t]* \t[^\t]*\(\) \t(.*)', 1) AS message
        FROM listener_log
    )
    WHERE logged_at IS NOT NULL
      AND regexp_matches(message, '^(Reading from |File processed and saved at: |Error processing file )')
    WINDOW run AS (PARTITION BY run_id ORDER BY line_no)
)
WHERE message LIKE 'Reading from %'
