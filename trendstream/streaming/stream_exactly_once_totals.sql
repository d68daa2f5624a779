SELECT topic, count(DISTINCT (feed, msg_partition, msg_offset)) AS times
FROM log_lines WHERE topic IS NOT NULL GROUP BY topic
