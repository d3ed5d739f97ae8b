SELECT run_id, line_no, output_path, count(file_path) AS file_count, count(file_path) > 0 AS ok,
       count(*) FILTER (is_data) AS data_files, coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
       count(*) FILTER (name = '_SUCCESS') > 0 AS has_marker
FROM (
    SELECT *, file_path[length(output_path) + 2:] AS name, regexp_full_match(name, '[^_./][^/]*\.parquet') AS is_data
    FROM attempts LEFT JOIN output_files ON starts_with(file_path, output_path || '/')
    WHERE outcome = 'saved'
)
GROUP BY ALL
