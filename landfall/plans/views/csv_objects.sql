SELECT * FROM objects WHERE is_visible AND file_format = 'csv'
