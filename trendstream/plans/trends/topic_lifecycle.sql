WITH timed AS (
    SELECT topic, viewed_at, date_trunc('hour', viewed_at) AS hour_start,
           count(*) OVER (PARTITION BY topic, hour_start) AS hour_views,
           cume_dist() OVER (PARTITION BY topic ORDER BY viewed_at) AS reached,
           viewed_at::DATE - (dense_rank() OVER (PARTITION BY topic ORDER BY viewed_at::DATE))::INT
               AS run
    FROM search_views WHERE viewed_at IS NOT NULL AND topic IS NOT NULL
),
runs AS (SELECT topic, run, count(DISTINCT viewed_at::DATE) AS days FROM timed GROUP BY ALL)
SELECT topic, count(*) AS views, min(viewed_at) AS first_at, max(viewed_at) AS last_at,
       first(hour_start ORDER BY hour_views DESC, hour_start) AS peak_hour,
       max(hour_views) AS peak_views, min(viewed_at) FILTER (reached >= 0.5) AS half_at,
       max(days)::INT AS longest_run
FROM timed JOIN runs USING (topic, run) GROUP BY topic
