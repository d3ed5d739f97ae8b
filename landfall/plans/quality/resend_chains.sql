WITH RECURSIVE held AS (
    SELECT DISTINCT object_id, feed, text FROM filled_lines JOIN csv_objects USING (object_id) WHERE rank > 0
), links AS (
    SELECT DISTINCT a.object_id AS a, b.object_id AS b FROM held a JOIN held b USING (feed, text)
), reach(object_id, reached) AS (
    SELECT a, b FROM links UNION SELECT object_id, b FROM reach JOIN links ON a = reached
)
SELECT object_id, chain_id, count(*) OVER (PARTITION BY chain_id) AS chain_size, shared_lines
FROM (SELECT object_id, min(reached) AS chain_id FROM reach GROUP BY ALL)
JOIN (
    SELECT object_id, count(*) FILTER (holders > 1) AS shared_lines
    FROM (SELECT object_id, count(*) OVER (PARTITION BY feed, text) AS holders FROM held) GROUP BY ALL
) USING (object_id)
