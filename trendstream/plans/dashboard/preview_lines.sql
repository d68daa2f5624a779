SELECT date_trunc('hour', arrived_at) AS batch_start,
       (row_number() OVER (
           PARTITION BY batch_start ORDER BY arrived_at, feed, msg_partition, msg_offset
       ))::INT AS place,
       line
FROM log_lines
QUALIFY place <= 10
