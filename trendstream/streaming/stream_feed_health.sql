WITH hourly AS (
    SELECT feed, date_trunc('hour', arrived_at) AS hour_start, count(*) AS all_lines,
           count(*) FILTER (NOT six_fields) AS bad_lines
    FROM log_lines GROUP BY ALL
),
expected AS (
    SELECT feed, unnest(generate_series(
        (SELECT min(hour_start) FROM hourly), (SELECT max(hour_start) FROM hourly),
        INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT feed FROM hourly)
)
SELECT feed, hour_start, coalesce(all_lines, 0) AS records, coalesce(bad_lines, 0) AS malformed,
       CASE WHEN records = 0 THEN 'silent'
            WHEN malformed * 20 > records THEN 'degraded' ELSE 'ok' END AS status
FROM expected LEFT JOIN hourly USING (feed, hour_start)
