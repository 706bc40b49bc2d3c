-- uses: layers
WITH paused AS (
    SELECT *, created_at > lag(created_at) OVER timeline + INTERVAL 30 MINUTE AS after_pause
    FROM payments
    WINDOW timeline AS (PARTITION BY user_id ORDER BY created_at, transaction_id)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY user_id ORDER BY created_at, transaction_id) AS session_no
    FROM paused
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS payments, count(*) FILTER (NOT paid) AS failed, sum(earned)::DOUBLE AS revenue,
       NOT last(paid ORDER BY created_at, transaction_id) AS abandoned
FROM numbered
GROUP BY user_id, session_no
