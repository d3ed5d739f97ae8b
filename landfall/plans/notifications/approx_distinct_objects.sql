-- The exact figures, and the true values of the two that the job estimates.
SELECT *, (
    SELECT count(DISTINCT object_key) FROM refs
    WHERE has_address AND refs.bucket_name = days.bucket_name AND sent_at::DATE BETWEEN sent_day - 6 AND sent_day
) AS true_keys_week
FROM (
    SELECT bucket_name, sent_at::DATE AS sent_day, count(*) AS reference_count,
           count(DISTINCT object_key) AS true_keys_day
    FROM refs WHERE has_address GROUP BY ALL
) days
