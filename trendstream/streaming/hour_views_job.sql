WITH totals AS (
    SELECT hour, sum(weight)::BIGINT AS times FROM log_lines WHERE hour IS NOT NULL GROUP BY hour
)
SELECT coalesce(t.hour, s.hour_key) AS hour, coalesce(t.times, s.times) AS times
FROM stored_hour_views s FULL JOIN totals t ON t.hour = s.hour_key
