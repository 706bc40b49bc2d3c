-- uses: layers
WITH methods AS (
    SELECT transaction_id, first(payment_method ORDER BY row_no) AS to_method
    FROM first_details GROUP BY transaction_id
),
retried AS (
    SELECT lag(to_method) OVER purchase AS from_method, to_method, paid, earned
    FROM payments LEFT JOIN methods USING (transaction_id)
    WINDOW purchase AS (PARTITION BY user_id, amount ORDER BY created_at, transaction_id)
    QUALIFY NOT lag(paid) OVER purchase
        AND created_at <= lag(created_at) OVER purchase + INTERVAL 30 MINUTE
)
SELECT from_method, to_method, count(*) AS retries, count(*) FILTER (paid) AS recovered,
       recovered / retries AS recovery_rate, sum(earned)::DOUBLE AS recovered_amount
FROM retried
GROUP BY from_method, to_method
