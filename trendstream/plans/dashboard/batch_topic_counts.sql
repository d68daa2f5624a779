SELECT time_bucket(INTERVAL 4 SECOND, arrived_at) AS batch_start, topic, count(*) AS times
FROM log_lines WHERE topic IS NOT NULL GROUP BY ALL
