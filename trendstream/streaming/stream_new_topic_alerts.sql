SELECT topic, arrived_at AS first_arrived_at, feed
FROM log_lines ANTI JOIN known_topics USING (topic)
WHERE topic IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY arrived_at, feed) = 1
