SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY arrived_at) AS milestone,
       arrived_at AS reached_at
FROM log_lines WHERE topic IS NOT NULL
QUALIFY regexp_full_match(milestone::VARCHAR, '10+')
