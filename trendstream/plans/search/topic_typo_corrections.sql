WITH topics AS (
    SELECT topic, count(*) AS views FROM search_views WHERE topic IS NOT NULL GROUP BY topic
),
shortened AS (
    SELECT topic, views, place, left(topic, place - 1) || substr(topic, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(topic))) AS place FROM topics)
),
neighbours (topic, views, other, other_views) AS (
    SELECT a.topic, a.views, b.topic, b.views FROM shortened a JOIN shortened b USING (place, rest)
    UNION
    SELECT a.topic, a.views, b.topic, b.views FROM shortened a JOIN topics b ON a.rest = b.topic
    UNION
    SELECT a.topic, a.views, b.topic, b.views FROM topics a JOIN shortened b ON a.topic = b.rest
)
SELECT topic, views, first(other ORDER BY other_views DESC, other) AS correction,
       max(other_views) AS correction_views
FROM neighbours WHERE other_views >= 10 * views GROUP BY topic, views
