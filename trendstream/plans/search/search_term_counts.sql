WITH terms AS (
    SELECT topic, count(*) AS topic_views,
           unnest(list_distinct(regexp_split_to_array(lower(topic), '[\[\]+\x{3000}\x00-\x20]')))
               AS term
    FROM search_views WHERE topic IS NOT NULL GROUP BY topic
)
SELECT term, sum(topic_views)::BIGINT AS views, count(*) AS topics,
       first(topic ORDER BY topic_views DESC, topic) AS top_topic
FROM terms WHERE term <> '' GROUP BY term
