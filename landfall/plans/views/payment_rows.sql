SELECT object_id, bucket_name, object_key, file_name, line_no,
       max(as_bigint) FILTER (name = 'payment_id') AS payment_id,
       max(cell) FILTER (name = 'account_no') AS account_no,
       max(as_date) FILTER (name = 'paid_on') AS paid_on,
       max(as_money) FILTER (name = 'amount') AS amount,
       max(cell) FILTER (name = 'currency') AS currency,
       max(cell) FILTER (name = 'memo') AS memo
FROM cells JOIN csv_objects USING (object_id)
WHERE feed = 'payments' AND is_first
GROUP BY ALL
