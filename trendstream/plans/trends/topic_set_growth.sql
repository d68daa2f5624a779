WITH seen AS (
    SELECT DISTINCT topic, viewed_at::DATE AS view_date,
           min(viewed_at::DATE) OVER (PARTITION BY topic) AS first_date
    FROM search_views WHERE viewed_at IS NOT NULL AND topic IS NOT NULL
),
daily AS (
    SELECT view_date, count(*) AS active_topics,
           count(*) FILTER (view_date = first_date AND topic NOT IN (FROM known_topics))
               AS new_topics
    FROM seen GROUP BY view_date
)
SELECT *, ((SELECT count(*) FROM known_topics) + sum(new_topics) OVER (ORDER BY view_date))::BIGINT
          AS total_topics
FROM daily
