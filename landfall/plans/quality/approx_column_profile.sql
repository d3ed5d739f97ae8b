-- The exact figures, the true distinct count, and the sorted numbers whose median the job estimates.
SELECT feed, name AS col_name, count(*) AS value_count, count(as_double) AS number_count,
       count(DISTINCT cell) AS true_distinct,
       list(as_double ORDER BY as_double) FILTER (as_double IS NOT NULL) AS numbers
FROM cells JOIN csv_objects USING (object_id)
WHERE NOT is_irregular AND cell IS NOT NULL
GROUP BY ALL
