WITH marked AS (
    SELECT user_id, viewed_at,
           coalesce(viewed_at > lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at)
                                + INTERVAL 1800 SECOND, true) AS opens
    FROM search_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY viewed_at) AS session FROM marked
),
visits AS (
    SELECT user_id, min(viewed_at)::DATE AS start_date, count(*) AS clicks,
           epoch(max(viewed_at) - min(viewed_at)) AS length
    FROM numbered GROUP BY user_id, session
)
SELECT start_date, count(*) AS sessions, sum(clicks)::BIGINT AS views,
       count(DISTINCT user_id) AS users, avg((clicks = 1)::INT) AS bounce_share,
       median(length) AS median_seconds
FROM visits GROUP BY start_date
