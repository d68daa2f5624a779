WITH totals AS (
    SELECT table_name, key, sum(times)::BIGINT AS times FROM (
        SELECT 'topics' AS table_name, topic AS key, 1 AS times FROM log_lines
        UNION ALL SELECT 'topics', topic, times FROM topic_totals
        UNION ALL SELECT 'hours', raw_hour, 1 FROM log_lines
    ) WHERE key IS NOT NULL GROUP BY ALL
), widths AS (
    SELECT *, CASE column_name WHEN 'times' THEN times ELSE length(key) END AS width
    FROM (VALUES ('topics', 'topic', 200::BIGINT), ('topics', 'times', 2147483647),
        ('hours', 'hour', 10), ('hours', 'times', 2147483647)) limits(table_name, column_name, allowed)
    LEFT JOIN totals USING (table_name)
)
SELECT table_name, column_name, allowed, coalesce(max(width), 0) AS needed,
    count(*) FILTER (width > allowed) AS misfits, misfits > 0 AS must_widen
FROM widths GROUP BY table_name, column_name, allowed
