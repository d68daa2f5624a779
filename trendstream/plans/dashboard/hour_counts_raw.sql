SELECT raw_hour AS hour, count(*) AS times
FROM log_lines WHERE raw_hour IS NOT NULL GROUP BY raw_hour
