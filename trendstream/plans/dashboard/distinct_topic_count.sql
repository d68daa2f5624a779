SELECT count(DISTINCT topic) AS total_topics FROM log_lines
