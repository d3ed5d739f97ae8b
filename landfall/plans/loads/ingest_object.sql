SELECT reading_id, meter_id, read_at, kwh, estimated, TIMESTAMP '2025-04-01' AS _processing_timestamp,
       o.file_name AS _source_file, stem || '_' || epoch(_processing_timestamp)::BIGINT AS output_name
FROM meter_rows JOIN objects o USING (object_id)
WHERE bucket_name = 'example-landing' AND object_key = 'meters/archive/readings_history.csv'
