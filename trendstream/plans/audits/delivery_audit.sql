WITH records AS (
    SELECT feed, msg_partition, msg_offset, arrived_at, msg_value, count(*) AS deliveries
    FROM log_records GROUP BY ALL
),
compared AS (
    SELECT *,
           msg_offset - lag(msg_offset) OVER (PARTITION BY feed, msg_partition ORDER BY msg_offset)
               AS step,
           count(msg_value) OVER (
               PARTITION BY feed, msg_value ORDER BY arrived_at
               RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
           ) AS recent_copies
    FROM records
)
SELECT feed, msg_partition, count(*) AS records, sum(deliveries - 1)::BIGINT AS redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets, count(*) FILTER (step > 1) AS gaps,
       count(*) FILTER (recent_copies > 0) AS resent
FROM compared GROUP BY feed, msg_partition
