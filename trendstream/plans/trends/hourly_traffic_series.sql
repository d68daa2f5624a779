WITH hourly AS (
    SELECT date_trunc('hour', viewed_at) AS hour_start, count(*) AS counted
    FROM search_views WHERE viewed_at IS NOT NULL GROUP BY ALL
),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly
)
SELECT hour_start, coalesce(counted, 0) AS views,
       avg(views) OVER (ORDER BY hour_start ROWS 23 PRECEDING) AS moving_mean,
       lag(views, 168) OVER (ORDER BY hour_start) AS week_ago_views
FROM hours LEFT JOIN hourly USING (hour_start)
