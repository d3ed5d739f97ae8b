SELECT bucket_name, object_key, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_references
FROM refs WHERE has_address
GROUP BY bucket_name, object_key
QUALIFY estimated_count * 200 >= total_references
