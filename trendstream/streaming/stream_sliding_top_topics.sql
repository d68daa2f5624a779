WITH windowed AS (
    SELECT topic, time_bucket(INTERVAL 15 MINUTE, arrived_at)
                  - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM log_lines WHERE topic IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, topic))::INT AS place,
       topic, count(*) AS times
FROM windowed GROUP BY window_start, topic
QUALIFY place <= 20
