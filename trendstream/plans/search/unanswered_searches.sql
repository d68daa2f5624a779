WITH searches AS (
    SELECT DISTINCT search_id, topic, user_id, len(results) = 0 AS is_empty,
        len(list_filter(results, lambda shown: shown.clicked)) > 0 AS is_answered
    FROM search_impressions WHERE topic IS NOT NULL AND results IS NOT NULL
)
SELECT topic, count(*) AS searches,
    count(*) FILTER (is_empty) AS found_nothing,
    count(*) FILTER (NOT is_empty AND NOT is_answered) AS abandoned,
    count(*) FILTER (NOT is_answered) / count(*) AS unanswered_share,
    count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (is_answered) AS unserved_users
FROM searches GROUP BY topic HAVING NOT bool_and(is_answered)
