WITH used AS (
    SELECT DISTINCT user_id, viewed_at, topic,
           count(DISTINCT user_id) OVER (PARTITION BY topic) AS users
    FROM search_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL AND topic IS NOT NULL
),
pairs AS (
    SELECT a.topic, b.topic AS related_topic, count(DISTINCT a.user_id) AS shared_users,
           shared_users / (a.users + b.users - shared_users) AS score
    FROM used a JOIN used b ON a.user_id = b.user_id AND a.topic <> b.topic
    WHERE abs(epoch_us(a.viewed_at) - epoch_us(b.viewed_at)) <= 600000000
    GROUP BY a.topic, b.topic, a.users, b.users
    HAVING shared_users >= 2
)
SELECT topic,
       (row_number() OVER (PARTITION BY topic ORDER BY score DESC, related_topic))::INT AS place,
       related_topic, shared_users, score
FROM pairs
QUALIFY place <= 5
