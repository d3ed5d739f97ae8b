SELECT object_id, col_pos, col_name, data_type FROM typed_columns
