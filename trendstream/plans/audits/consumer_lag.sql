WITH positions AS (
    SELECT consumer_group, feed, msg_partition, next_offset FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, feed, msg_partition
        ORDER BY committed_at DESC, next_offset DESC) = 1
),
per_group AS (
    SELECT unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group,
           feed, msg_partition, msg_offset, arrived_at
    FROM log_records
)
SELECT consumer_group, feed, msg_partition, next_offset, max(msg_offset) + 1 AS end_offset,
       count(DISTINCT msg_offset) FILTER (coalesce(msg_offset >= next_offset, true)) AS unread,
       min(arrived_at) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_unread_at
FROM per_group LEFT JOIN positions USING (consumer_group, feed, msg_partition)
GROUP BY ALL
