SELECT object_id, if(feed IN (SELECT feed FROM feed_columns), feed, NULL) AS known_feed
FROM csv_files
WHERE row_count > 0 AND (feed NOT IN (SELECT feed FROM feed_columns) OR modified_at >= TIMESTAMP '2025-03-22')
