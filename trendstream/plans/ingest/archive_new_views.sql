WITH timed AS (
    SELECT *, arrived_at + INTERVAL 5 MINUTE AS latest,
           latest::DATE + nullif(regexp_extract(
               fields[1], '(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])[\x00-\x20]*$', 1
           ), '')::TIME AS same_day
    FROM log_lines WHERE six_fields
)
SELECT DISTINCT feed, msg_partition, msg_offset,
       CASE WHEN same_day <= latest THEN same_day ELSE same_day - INTERVAL 1 DAY END AS viewed_at,
       fields[2] AS user_id, topic, fields[6] AS url
FROM timed WHERE same_day IS NOT NULL
