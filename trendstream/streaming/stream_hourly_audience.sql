SELECT date_trunc('hour', viewed_at) AS hour_start, count(*) AS views,
       count(DISTINCT user_id) AS users, count(DISTINCT topic) AS topics
FROM search_views WHERE viewed_at IS NOT NULL GROUP BY hour_start
