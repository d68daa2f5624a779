WITH ranked AS (
    SELECT viewed_at::DATE AS view_date, count(*) AS own,
           row_number() OVER from_top AS place, sum(count(*)) OVER from_top AS covered,
           sum(count(*)) OVER (PARTITION BY view_date) AS total
    FROM search_views WHERE viewed_at IS NOT NULL AND topic IS NOT NULL
    GROUP BY view_date, topic
    WINDOW from_top AS (PARTITION BY view_date ORDER BY count(*) DESC, topic)
)
SELECT view_date, sum(own)::BIGINT AS views, count(*) AS topics,
       count(*) FILTER (own = 1) AS single_view_topics,
       sum(own) FILTER (place <= 20) / sum(own) AS top20_share,
       min(place) FILTER (covered * 2 >= total) AS topics_for_half,
       min(place) FILTER (covered * 10 >= total * 9) AS topics_for_90
FROM ranked GROUP BY view_date
