SELECT coalesce(viewed_at, arrived_at)::DATE AS view_date, count(DISTINCT view_id) AS kept,
       count(*) - kept AS dropped
FROM search_views GROUP BY view_date
