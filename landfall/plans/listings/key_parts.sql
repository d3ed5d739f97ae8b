SELECT object_id, file_name, file_format, stem, string_split(file_name, '.')[1] AS first_stem FROM objects
