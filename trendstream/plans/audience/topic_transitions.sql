WITH steps AS (
    SELECT user_id, viewed_at, topic, lead(topic) OVER in_order AS next_topic,
           lead(viewed_at) OVER in_order AS next_at
    FROM search_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL AND topic IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY viewed_at, view_id)
)
SELECT topic, next_topic, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM steps WHERE topic <> next_topic AND next_at <= viewed_at + INTERVAL 1800 SECOND
GROUP BY topic, next_topic
