-- uses: layers
WITH accounts AS (
    SELECT date_trunc('month', u.created_at::TIMESTAMP)::DATE AS signup_month,
           count(p.user_id) > 0 AS has_tried,
           min(p.created_at::DATE) FILTER (p.paid) AS first_paid,
           first_paid - u.created_at::DATE AS wait
    FROM first_users u LEFT JOIN payments p ON p.user_id = u.user_id
    WHERE u.user_id IS NOT NULL
    GROUP BY u.user_id, u.created_at
)
SELECT signup_month, count(*) AS signups, count(*) FILTER (has_tried) AS tried,
       count(first_paid) AS paid,
       count(*) FILTER (wait < 0) AS paid_before_signup,
       count(*) FILTER (wait BETWEEN 0 AND 30) AS paid_within_30d,
       median(wait) FILTER (wait >= 0) AS median_wait_days
FROM accounts
GROUP BY signup_month
