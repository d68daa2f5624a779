SELECT *, to_json({'date': report_date, 'topics': topics, 'topicsTimes': topics_times})::VARCHAR
          AS report
FROM (
    SELECT '2024-06-07' AS report_date,
           coalesce(list(topic ORDER BY times DESC NULLS LAST, topic NULLS LAST), []) AS topics,
           coalesce(list(times ORDER BY times DESC NULLS LAST), []) AS topics_times
    FROM stored_top_topics
)
