SELECT feed, msg_partition, msg_offset, fields[1] AS access_time, fields[2] AS user_id, topic,
       try_cast(regexp_extract(fields[4], '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS INT)
           AS result_rank,
       try_cast(regexp_extract(fields[5], '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS INT)
           AS click_order,
       fields[6] AS url, six_fields
FROM log_lines
