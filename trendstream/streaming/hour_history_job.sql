-- A run over a data folder takes everything in one batch, number 0.
SELECT 0::BIGINT AS batch_id, raw_hour AS hour, count(*) AS times
FROM log_lines WHERE raw_hour IS NOT NULL GROUP BY raw_hour
