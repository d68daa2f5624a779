SELECT count(*) AS total_topics, to_json({'totalTopics': count(*)})::VARCHAR AS report
FROM known_topics
