WITH counts AS (
    SELECT date_trunc('hour', arrived_at) AS batch, raw_hour, count(*) AS views
    FROM log_lines GROUP BY ALL
)
SELECT batch_start, raw_hour AS hour,
       coalesce(sum(views) FILTER (batch = batch_start), 0)::BIGINT AS batch_times,
       sum(views)::BIGINT AS times
FROM (SELECT DISTINCT batch AS batch_start FROM counts) JOIN counts ON batch <= batch_start
WHERE raw_hour IS NOT NULL
GROUP BY batch_start, raw_hour
