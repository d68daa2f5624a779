WITH counts AS (
    SELECT date_trunc('hour', arrived_at) AS batch, topic, count(*) AS views
    FROM log_lines GROUP BY ALL
)
SELECT batch_start,
       (row_number() OVER (PARTITION BY batch_start ORDER BY sum(views) DESC, topic))::INT AS place,
       topic, sum(views)::BIGINT AS times
FROM (SELECT DISTINCT batch AS batch_start FROM counts) JOIN counts ON batch <= batch_start
WHERE topic IS NOT NULL
GROUP BY batch_start, topic
QUALIFY place <= 20
