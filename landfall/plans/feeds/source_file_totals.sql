SELECT file_name AS _source_file, coalesce(currency, '') AS currency, count(DISTINCT object_id) AS object_count,
       count(*) AS row_count, count(*) - count(amount) AS missing_amounts,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM payment_rows SEMI JOIN refs USING (bucket_name, object_key)
GROUP BY ALL
