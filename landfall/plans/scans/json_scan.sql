SELECT object_id,
       if(json_type(document, '$.device_id') = 'VARCHAR', document ->> '$.device_id', NULL) AS device_id,
       if(json_type(document, '$.seen_at') = 'VARCHAR', document ->> '$.seen_at', NULL) AS seen_at,
       try_cast((document -> '$.battery')::VARCHAR AS DOUBLE) AS battery,
       try_cast((document -> '$.geo.lat')::VARCHAR AS DOUBLE) AS lat,
       try_cast((document -> '$.geo.lon')::VARCHAR AS DOUBLE) AS lon,
       if(json_type(document, '$.tags') = 'ARRAY',
          [if(json_type(tag) = 'VARCHAR', tag ->> '$', NULL) FOR tag IN json_extract(document, '$.tags[*]')],
          NULL) AS tags,
       if(json_type(document, '$.firmware.major') LIKE '%BIGINT',
          try_cast(document ->> '$.firmware.major' AS BIGINT), NULL) AS firmware_major,
       if(document IS NULL, text, NULL) AS corrupt_line
FROM json_lines WHERE feed = 'devices'
