-- uses: layers
SELECT created_at::DATE AS transaction_date, count(*) AS payments,
       count(DISTINCT user_id) AS active_users, sum(money)::DOUBLE AS total_amount,
       sum(earned)::DOUBLE AS revenue, count(*) FILTER (paid) / count(*) AS success_rate
FROM payments
GROUP BY ALL
