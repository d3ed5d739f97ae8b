SELECT object_id, 'tmp/' || stem || '_' || floor(epoch(modified_at))::BIGINT AS output_path,
       count(*) OVER (PARTITION BY output_path) AS sharers,
       row_number() OVER (PARTITION BY output_path ORDER BY modified_at DESC, object_id DESC) > 1 AS is_overwritten
FROM csv_objects
