WITH clicks AS (
    SELECT topic, url,
           CASE WHEN click_order = 1 AND result_rank >= 1 THEN result_rank END AS first_rank,
           count(url) OVER (PARTITION BY topic) / count(*) OVER (PARTITION BY topic, url) AS rarity
    FROM search_views WHERE topic IS NOT NULL
)
SELECT topic, count(*) AS views, count(first_rank) AS first_clicks,
       avg((first_rank = 1)::INT) AS top_result_share, avg(1 / first_rank) AS mean_reciprocal_rank,
       avg(CASE WHEN url IS NOT NULL THEN log2(rarity) END) AS url_entropy
FROM clicks GROUP BY topic
