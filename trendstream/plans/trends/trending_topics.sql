WITH hourly AS (
    SELECT date_trunc('hour', viewed_at) AS hour_start, topic, count(*) AS views
    FROM search_views WHERE viewed_at IS NOT NULL AND topic IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT *, coalesce(sum(views) OVER (
                  PARTITION BY topic ORDER BY hour_start
                  RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
              ), 0)::BIGINT AS prior_views,
           views / (prior_views + 1) AS lift
    FROM hourly
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY lift DESC, views DESC, topic))::INT
           AS place,
       topic, views, prior_views, lift
FROM scored
QUALIFY place <= 10
