SELECT ['date_hour', 'date', 'hour', 'all'][grouping(view_date, hour_of_day) + 1] AS grain,
       view_date, hour_of_day, count(*) AS views, count(DISTINCT user_id) AS users,
       count(DISTINCT topic) AS topics
FROM (
    SELECT viewed_at::DATE AS view_date, hour(viewed_at)::INT AS hour_of_day, user_id, topic
    FROM search_views WHERE viewed_at IS NOT NULL
)
GROUP BY CUBE (view_date, hour_of_day)
HAVING views > 0
