SELECT hour, count(hour_key) AS stored_rows, max(times) AS times
FROM (VALUES ('04'), ('09'), ('7'), ('default')) asked (hour)
LEFT JOIN hour_snapshots ON hour_key = hour
GROUP BY hour
