WITH marked AS (
    SELECT user_id, viewed_at, topic,
           coalesce(viewed_at > lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at)
                                + INTERVAL 1800 SECOND, true) AS opens
    FROM search_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY viewed_at) AS session FROM marked
)
SELECT user_id, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS views,
       count(DISTINCT topic) AS topics
FROM numbered GROUP BY user_id, session
