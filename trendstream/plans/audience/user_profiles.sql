WITH counted AS (
    SELECT user_id, viewed_at, topic, hour(viewed_at)::INT AS hour_of_day,
           count(topic) OVER (PARTITION BY user_id, topic) AS topic_views,
           count(*) OVER (PARTITION BY user_id, hour_of_day) AS hour_views
    FROM search_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
)
SELECT user_id, count(*) AS views, count(DISTINCT topic) AS topics,
       count(DISTINCT viewed_at::DATE)::INT AS active_days,
       min(viewed_at) AS first_at, max(viewed_at) AS last_at,
       first(topic ORDER BY topic_views DESC, topic) AS favourite_topic,
       first(hour_of_day ORDER BY hour_views DESC, hour_of_day) AS busiest_hour
FROM counted GROUP BY user_id
