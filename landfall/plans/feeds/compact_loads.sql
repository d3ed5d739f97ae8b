SELECT coalesce(strftime(read_at, '%Y-%m-%d'), 'unknown') AS read_day, count(*) AS rows_kept,
       sum(deliveries - 1)::BIGINT AS rows_dropped, count(DISTINCT first_id) AS source_objects, sum(kwh) AS total_kwh
FROM (
    SELECT reading_id, meter_id, read_at, kwh, estimated, count(*) AS deliveries,
           first(object_id ORDER BY modified_at, object_id) AS first_id
    FROM meter_rows GROUP BY ALL
)
GROUP BY ALL
