WITH clicks AS (
    SELECT DISTINCT view_id, user_id, topic, viewed_at, click_order FROM search_views
    WHERE user_id IS NOT NULL AND topic IS NOT NULL AND viewed_at IS NOT NULL
)
SELECT a.view_id, count(b.view_id) AS follow_ups, min(b.viewed_at) AS next_click_at
FROM clicks a LEFT JOIN clicks b
    ON b.user_id = a.user_id AND b.topic = a.topic AND b.click_order > 1
    AND b.viewed_at BETWEEN a.viewed_at AND a.viewed_at + INTERVAL 600 SECOND
WHERE a.click_order = 1
GROUP BY a.view_id
