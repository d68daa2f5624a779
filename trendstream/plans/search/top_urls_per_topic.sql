SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, url))::INT AS place,
       url, count(*) AS views, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share,
       min(result_rank) FILTER (result_rank >= 1) AS best_rank
FROM search_views WHERE topic IS NOT NULL AND url IS NOT NULL
GROUP BY topic, url
QUALIFY place <= 3
