SELECT object_id, reading_id, meter_id, read_at, kwh, estimated, voltage,
       TIMESTAMP '2025-04-01' AS _processing_timestamp, file_name AS _source_file
FROM meter_rows
