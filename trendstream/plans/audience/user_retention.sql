WITH active AS (
    SELECT DISTINCT user_id, viewed_at::DATE AS view_date,
           min(viewed_at::DATE) OVER (PARTITION BY user_id) AS cohort_date
    FROM search_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
),
cohorts AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY ALL)
SELECT cohort_date, (view_date - cohort_date)::INT AS days_later, count(*) AS users, cohort_users,
       count(*) / cohort_users AS share
FROM active JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_later, cohort_users
