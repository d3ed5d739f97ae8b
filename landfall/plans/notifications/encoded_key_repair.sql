SELECT broken.bucket_name, broken.object_key, decoded_key, object_id, reference_count
FROM (
    SELECT bucket_name, object_key, count(*) AS reference_count,
           if(regexp_full_match(object_key, '([^%]|%[0-9A-Fa-f]{2})*'),
              try(url_decode(replace(object_key, '+', ' '))), NULL) AS decoded_key
    FROM refs ANTI JOIN objects USING (bucket_name, object_key)
    WHERE has_address AND regexp_matches(object_key, '[+%]')
    GROUP BY bucket_name, object_key
) broken
LEFT JOIN objects ON objects.bucket_name = broken.bucket_name AND objects.object_key = decoded_key
