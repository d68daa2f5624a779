WITH decisions AS (
    SELECT topic, labelled_at, category FROM topic_labels
    QUALIFY row_number() OVER (PARTITION BY topic, labelled_at ORDER BY label_id DESC) = 1
)
SELECT viewed_at::DATE AS view_date, category, count(*) AS views, count(DISTINCT user_id) AS users
FROM search_views v ASOF LEFT JOIN decisions d ON v.topic = d.topic AND viewed_at >= labelled_at
WHERE viewed_at IS NOT NULL
GROUP BY ALL
