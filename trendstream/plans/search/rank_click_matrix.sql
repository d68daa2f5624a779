SELECT click_order, result_rank, count(*) AS views,
       count(*) / sum(count(*)) OVER same_order AS share,
       sum(count(*)) OVER (same_order ORDER BY result_rank) / sum(count(*)) OVER same_order
           AS running_share
FROM search_views WHERE result_rank >= 1 AND click_order >= 1
GROUP BY click_order, result_rank
WINDOW same_order AS (PARTITION BY click_order)
