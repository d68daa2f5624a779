WITH ranked AS (
    SELECT viewed_at::DATE AS view_date, topic, count(*) AS views,
           row_number() OVER (PARTITION BY view_date ORDER BY count(*) DESC, topic) AS place,
           count(*) / sum(count(*)) OVER (PARTITION BY view_date) AS share
    FROM search_views WHERE viewed_at IS NOT NULL AND topic IS NOT NULL
    GROUP BY view_date, topic
)
SELECT today.view_date, today.place::INT AS place, today.topic, today.views, today.share,
       yesterday.place AS previous_place
FROM ranked today
LEFT JOIN ranked yesterday
    ON yesterday.topic = today.topic AND yesterday.view_date = today.view_date - 1
WHERE today.place <= 20
