-- The manifest entries, split into bucket and key.
SELECT manifest_id, uri, string_split(uri, '/')[3] AS bucket_name,
       if(bucket_name IS NULL, NULL, coalesce(array_to_string(string_split(uri, '/')[4:], '/'), '')) AS object_key
FROM manifest_entries
