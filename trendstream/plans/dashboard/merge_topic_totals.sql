SELECT topic, coalesce(times, 0) + coalesce(views, 0) AS times,
       CASE WHEN topic_totals.times IS NULL THEN 'insert'
            WHEN views IS NULL THEN 'keep' ELSE 'update' END AS change
FROM topic_totals
FULL JOIN (SELECT topic, count(*) AS views FROM log_lines WHERE topic IS NOT NULL GROUP BY topic)
USING (topic)
