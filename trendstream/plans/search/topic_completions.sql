WITH completions AS (
    SELECT lower(trim(translate(topic, '[]', ''), ' ')) AS completion, count(*) AS views
    FROM search_views WHERE topic IS NOT NULL GROUP BY completion
),
prefixed AS (
    SELECT *, left(completion, unnest(generate_series(1, least(length(completion), 6)))) AS prefix
    FROM completions
)
SELECT prefix,
       (row_number() OVER (PARTITION BY prefix ORDER BY views DESC, completion))::INT AS place,
       completion, views
FROM prefixed
QUALIFY place <= 5
