WITH saved AS (
    SELECT output_path, first(output_path) OVER (
        PARTITION BY bucket_name, object_key ORDER BY started_at DESC, run_id DESC, line_no DESC) AS current_path
    FROM attempts WHERE outcome = 'saved'
), logged AS (
    SELECT output_path, bool_or(output_path = current_path) AS is_current,
           bool_and(file_path IS NOT NULL) AS is_replaced
    FROM saved LEFT JOIN output_files ON starts_with(file_path, current_path || '/')
    GROUP BY ALL
)
SELECT output_path,
       CASE is_current WHEN true THEN 'current' WHEN false THEN 'superseded' ELSE 'unlogged' END AS verdict,
       verdict = 'superseded' AND is_replaced AS has_successor, file_count, total_bytes
FROM (
    SELECT array_to_string(string_split(file_path, '/')[:3], '/') AS output_path,
           count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
    FROM output_files WHERE len(string_split(file_path, '/')) >= 4 GROUP BY ALL
) LEFT JOIN logged USING (output_path)
