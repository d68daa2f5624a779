SELECT hour, sum(weight)::BIGINT AS times FROM log_lines WHERE hour IS NOT NULL GROUP BY hour
