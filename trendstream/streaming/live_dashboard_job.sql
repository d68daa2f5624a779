SELECT 'total' AS panel, 'totalTopics' AS label, count(DISTINCT topic) AS amount FROM log_lines
UNION ALL
(SELECT 'top', topic, count(*) AS times FROM log_lines WHERE topic IS NOT NULL
 GROUP BY topic ORDER BY times DESC, topic LIMIT 20)
UNION ALL
SELECT 'hours', hour, sum(weight)::BIGINT FROM log_lines WHERE hour IS NOT NULL GROUP BY hour
