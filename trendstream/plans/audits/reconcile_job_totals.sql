SELECT feed, arrived_at::DATE AS arrival_date, count(*) AS records, count(topic) AS topic_views,
       count(raw_hour) AS raw_hour_views, count(raw_hour) FILTER (six_fields) AS checked_hour_views,
       count(*) FILTER (topic IS NULL AND raw_hour IS NULL) AS uncounted
FROM log_lines GROUP BY ALL
