SELECT topic, count(*) AS times FROM log_lines WHERE topic IS NOT NULL
GROUP BY topic ORDER BY times DESC, topic LIMIT 20
