WITH per_topic AS (
    SELECT date_trunc('hour', viewed_at) AS hour_start, topic, count(*) AS counted
    FROM search_views WHERE viewed_at IS NOT NULL GROUP BY ALL
),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM per_topic
),
series AS (
    SELECT hour_start, (hour(hour_start), isodow(hour_start) >= 6) AS peers,
           coalesce(sum(counted), 0)::BIGINT AS views,
           first(topic ORDER BY counted DESC, topic) FILTER (topic IS NOT NULL) AS top_topic
    FROM hours LEFT JOIN per_topic USING (hour_start) GROUP BY hour_start
),
usual AS (SELECT *, median(views) OVER (PARTITION BY peers) AS usual_views FROM series)
SELECT hour_start, views, usual_views,
       median(abs(views - usual_views)) OVER (PARTITION BY peers) AS spread, top_topic
FROM usual
QUALIFY abs(views - usual_views) > 5 * greatest(spread, 1)
