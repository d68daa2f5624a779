SELECT viewed_at::DATE AS view_date, topic,
       count(*) FILTER (arrived_at < viewed_at::DATE + INTERVAL 1 DAY) AS published_views,
       count(*) AS final_views
FROM search_views WHERE viewed_at IS NOT NULL AND topic IS NOT NULL
GROUP BY view_date, topic
HAVING final_views > published_views
