SELECT topic FROM known_topics
UNION
SELECT topic FROM log_lines WHERE topic IS NOT NULL
