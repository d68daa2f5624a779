WITH robots AS (
    SELECT DISTINCT user_id, true AS is_robot
    FROM (SELECT DISTINCT view_id, user_id, viewed_at FROM search_views WHERE viewed_at IS NOT NULL)
    QUALIFY lead(viewed_at, 19) OVER (PARTITION BY user_id ORDER BY viewed_at)
            <= viewed_at + INTERVAL 60 SECOND
),
counts AS (
    SELECT topic, count(*) - count(is_robot) AS times, count(is_robot) AS robot_views
    FROM search_views LEFT JOIN robots USING (user_id) WHERE topic IS NOT NULL GROUP BY topic
)
SELECT (row_number() OVER (ORDER BY times DESC, topic))::INT AS place, topic, times, robot_views
FROM counts WHERE times > 0
QUALIFY place <= 20
