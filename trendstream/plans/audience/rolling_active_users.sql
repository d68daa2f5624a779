WITH covered AS (
    SELECT user_id, viewed_at::DATE AS active_on, unnest([0, 1, 2, 3, 4, 5, 6]) AS age
    FROM search_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
)
SELECT active_on + age AS view_date, count(DISTINCT user_id) FILTER (age = 0) AS daily_users,
       count(DISTINCT user_id) AS weekly_users, daily_users / weekly_users AS stickiness
FROM covered GROUP BY view_date HAVING daily_users > 0
