WITH files AS (SELECT line, count(*) AS in_files FROM log_file_lines GROUP BY line),
sent AS (
    SELECT line, count(DISTINCT (msg_partition, msg_offset)) AS in_feed
    FROM log_lines WHERE feed = 'app' AND line IS NOT NULL GROUP BY line
)
SELECT line, coalesce(in_files, 0) AS file_times, coalesce(in_feed, 0) AS feed_times,
       CASE WHEN feed_times < file_times THEN 'lost'
            WHEN file_times = 0 THEN 'unlogged' ELSE 'resent' END AS finding
FROM files FULL JOIN sent USING (line)
WHERE file_times <> feed_times
