WITH RECURSIVE name_sets AS (
    SELECT list_sort(list_distinct(names)) AS name_set, min(object_id) AS layout
    FROM csv_files WHERE header IS NOT NULL GROUP BY ALL
), links AS (
    SELECT a.layout AS a, b.layout AS b
    FROM name_sets a JOIN name_sets b
      ON 5 * len(list_intersect(a.name_set, b.name_set)) >= 3 * len(list_distinct(a.name_set || b.name_set))
), reach(layout, reached) AS (
    SELECT a, b FROM links UNION SELECT layout, b FROM reach JOIN links ON a = reached
)
SELECT object_id, family_id, count(*) OVER family AS family_size, count(DISTINCT layout) OVER family AS layout_count
FROM csv_files
JOIN name_sets ON name_set = list_sort(list_distinct(names))
JOIN (SELECT layout, min(reached) AS family_id FROM reach GROUP BY ALL) USING (layout)
WINDOW family AS (PARTITION BY family_id)
