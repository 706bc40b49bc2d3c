-- uses: layers
WITH aged AS (
    SELECT user_id, money,
           date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, created_at) AS months_since,
           date_diff('month', cohort_month, max(created_at) OVER ()) AS final_age
    FROM payments WHERE paid
),
grid AS (
    SELECT cohort_month, unnest(generate_series(0, max(final_age)))::INTEGER AS months_since,
           count(DISTINCT user_id) AS cohort_users
    FROM aged GROUP BY cohort_month
)
SELECT cohort_month, grid.months_since, cohort_users,
       count(DISTINCT user_id) AS active_users,
       active_users / cohort_users AS retention,
       coalesce(sum(money), 0)::DOUBLE AS revenue
FROM grid LEFT JOIN aged USING (cohort_month, months_since)
GROUP BY cohort_month, grid.months_since, cohort_users
