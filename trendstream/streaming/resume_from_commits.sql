WITH positions AS (
    SELECT feed, msg_partition, next_offset FROM offset_commits
    WHERE consumer_group = 'top_topics'
    QUALIFY row_number() OVER (
        PARTITION BY feed, msg_partition ORDER BY committed_at DESC, next_offset DESC) = 1
)
SELECT topic, count(*) AS times
FROM log_lines JOIN positions USING (feed, msg_partition)
WHERE msg_offset >= next_offset AND topic IS NOT NULL
GROUP BY topic
