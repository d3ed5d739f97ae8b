SELECT parcel_id, depot, updated_at, weight_kg, stage, object_id, file_name AS _source_file
FROM (
    SELECT object_id, file_name, modified_at, line_no,
           max(as_bigint) FILTER (name = 'parcel_id') AS parcel_id,
           max(cell) FILTER (name = 'depot') AS depot,
           max(as_timestamp) FILTER (name = 'updated_at') AS updated_at,
           max(as_double) FILTER (name = 'weight_kg') AS weight_kg,
           max(cell) FILTER (name = 'stage') AS stage
    FROM cells JOIN csv_objects USING (object_id) SEMI JOIN refs USING (bucket_name, object_key)
    WHERE feed = 'parcels' AND is_first
    GROUP BY ALL
)
WHERE parcel_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY parcel_id ORDER BY updated_at DESC, modified_at DESC, object_id DESC, line_no DESC) = 1
