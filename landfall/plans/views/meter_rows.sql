SELECT object_id, file_name, modified_at, line_no,
       max(as_bigint) FILTER (name = 'reading_id') AS reading_id,
       max(cell) FILTER (name = 'meter_id') AS meter_id,
       max(as_timestamp) FILTER (name = 'read_at') AS read_at,
       max(as_double) FILTER (name = 'kwh') AS kwh,
       max(as_boolean) FILTER (name = 'estimated') AS estimated,
       max(as_int) FILTER (name = 'voltage') AS voltage
FROM cells JOIN csv_objects USING (object_id)
WHERE feed = 'meters' AND is_first
GROUP BY ALL
