SELECT object_id, coalesce(header, '') AS header_line, greatest(size_bytes, 0) AS size_bytes FROM csv_files
