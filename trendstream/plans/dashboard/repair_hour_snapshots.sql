SELECT right(regexp_replace(hour_key, '^[\x00-\x20]+', ''), 2) AS hour,
       sum(total)::BIGINT AS times, count(*) AS raw_keys, sum(key_rows)::BIGINT AS snapshot_rows
FROM (
    SELECT hour_key, max(times) AS total, count(*) AS key_rows FROM hour_snapshots
    WHERE hour_key IS NOT NULL AND times IS NOT NULL GROUP BY hour_key
)
GROUP BY hour
