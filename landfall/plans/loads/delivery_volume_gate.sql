SELECT object_id, row_count, usual_rows,
       CASE WHEN coalesce(usual_rows, 0) = 0 THEN 'unjudged'
            WHEN 4 * row_count < usual_rows THEN 'too_small'
            WHEN row_count > 4 * usual_rows THEN 'too_large'
            ELSE 'normal' END AS verdict,
       if(verdict IN ('too_small', 'too_large'), 0, row_count) AS published_rows
FROM (
    SELECT object_id, row_count,
           if(count(*) OVER recent >= 3, quantile_disc(row_count, 0.5) OVER recent, NULL) AS usual_rows
    FROM csv_files
    WINDOW recent AS (
        PARTITION BY bucket_name, folder ORDER BY modified_at, object_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
