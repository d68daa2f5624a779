SELECT *, to_json({'hourList': hour_list, 'topicNumList': topic_num_list})::VARCHAR AS report
FROM (
    SELECT coalesce(list(hour_key ORDER BY hour_key NULLS LAST), []) AS hour_list,
           coalesce(list(times ORDER BY hour_key NULLS LAST, times NULLS LAST), [])
               AS topic_num_list
    FROM stored_hour_views
)
