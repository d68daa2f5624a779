SELECT feed,
       CASE WHEN line IS NULL THEN 'null_value'
            WHEN NOT six_fields THEN 'field_count'
            WHEN hour IS NULL THEN 'no_colon'
            WHEN NOT regexp_full_match(hour, '[01][0-9]|2[0-3]') THEN 'odd_hour'
            ELSE 'ok' END AS verdict,
       verdict IN ('ok', 'odd_hour') AS accepted,
       count(*) AS records
FROM log_lines GROUP BY feed, verdict
