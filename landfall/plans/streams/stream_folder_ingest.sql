SELECT bucket_name, object_key, payment_id, account_no, paid_on, amount, currency, memo, file_name AS _source_file
FROM payment_rows
