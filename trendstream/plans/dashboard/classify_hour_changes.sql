SELECT hour, sum(weight)::BIGINT AS times,
       CASE WHEN hour IN (SELECT hour_key FROM stored_hour_views) THEN 'update' ELSE 'insert' END
           AS change
FROM log_lines WHERE hour IS NOT NULL GROUP BY hour
