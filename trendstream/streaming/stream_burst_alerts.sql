WITH windows AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, arrived_at) AS window_start, topic, count(*) AS views
    FROM log_lines WHERE topic IS NOT NULL GROUP BY ALL
)
SELECT window_start, topic, views,
       coalesce(sum(views) OVER (
           PARTITION BY topic ORDER BY window_start
           RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 10 MINUTE PRECEDING
       ), 0)::BIGINT AS prior_views
FROM windows
QUALIFY views >= 5 AND views * 2 >= prior_views
