WITH ranking AS (
    SELECT topic, count(*) AS times FROM log_lines WHERE topic IS NOT NULL
    GROUP BY topic ORDER BY times DESC, topic LIMIT 20
)
SELECT topic, times FROM ranking
UNION ALL
SELECT topic, times FROM stored_top_topics WHERE NOT EXISTS (SELECT 1 FROM ranking)
