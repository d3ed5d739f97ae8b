SELECT object_id, row_count,
       if(modified_at >= TIMESTAMP '2025-03-15', TIMESTAMP '2025-04-02', TIMESTAMP '2025-04-01') AS first_written,
       first_written AS last_written
FROM csv_files WHERE row_count > 0
