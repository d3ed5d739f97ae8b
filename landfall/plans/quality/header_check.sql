SELECT object_id, feed,
       CASE WHEN list_has_any(missing_columns, required) THEN 'unusable'
            WHEN len(missing_columns) > 0 THEN 'incomplete'
            WHEN len(extra_columns) > 0 THEN 'extended'
            WHEN names <> declared THEN 'reordered'
            ELSE 'match' END AS verdict,
       missing_columns, extra_columns
FROM (
    SELECT *, [name FOR name IN declared IF NOT list_contains(names, name)] AS missing_columns,
              [name FOR name IN names IF NOT list_contains(declared, name)] AS extra_columns
    FROM csv_files JOIN (
        SELECT feed, list(lower(col_name) ORDER BY col_pos, col_name) AS declared,
               list(lower(col_name)) FILTER (is_required) AS required
        FROM feed_columns GROUP BY feed
    ) USING (feed)
)
