-- uses: layers
SELECT transaction_id, user_id, created_at AS transaction_at,
       count(*) OVER recent AS payments_10m,
       count(*) FILTER (NOT paid) OVER recent AS failed_10m,
       (sum(money) OVER recent)::DOUBLE AS amount_10m
FROM payments
WINDOW recent AS (PARTITION BY user_id ORDER BY created_at RANGE INTERVAL 10 MINUTE PRECEDING)
QUALIFY payments_10m >= 5
