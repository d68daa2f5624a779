SELECT regexp_split_to_array(regexp_replace(lower(trim(url, ' ')), '^https?://', ''), '[/?#:]')[1]
           AS host,
       count(*) AS views, count(DISTINCT user_id) AS users, count(DISTINCT topic) AS topics,
       avg(result_rank) FILTER (result_rank >= 1) AS mean_rank
FROM search_views WHERE host <> '' GROUP BY host
