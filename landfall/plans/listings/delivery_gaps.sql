SELECT *, (coalesce(next_day, DATE '2025-03-29') - last_day)::INT AS gap_days,
       (quantile_disc(next_day - last_day, 0.5) OVER sender)::INT AS usual_days
FROM (
    SELECT *, lead(last_day) OVER (PARTITION BY bucket_name, folder ORDER BY last_day) AS next_day
    FROM (SELECT DISTINCT bucket_name, folder, modified_at::DATE AS last_day FROM objects WHERE is_visible)
    WHERE last_day < DATE '2025-03-29'
)
WINDOW sender AS (PARTITION BY bucket_name, folder)
QUALIFY count(*) OVER sender >= 3 AND gap_days > usual_days
