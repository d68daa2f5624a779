SELECT hour, (row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, topic))::INT AS place,
       topic, count(*) AS times
FROM log_lines WHERE six_fields AND hour IS NOT NULL
GROUP BY hour, topic
QUALIFY place <= 10
