-- uses: layers
SELECT grouping(month_start, payment_method, channel)::INTEGER AS rolled_up,
       month_start, payment_method, channel,
       count(DISTINCT transaction_id) AS total_transactions,
       count(DISTINCT user_id) AS total_users,
       sum(money)::DOUBLE AS total_amount,
       sum(earned)::DOUBLE AS revenue,
       count(*) FILTER (paid) / total_transactions AS success_rate
FROM (SELECT *, date_trunc('month', transaction_at)::DATE AS month_start FROM facts)
GROUP BY CUBE (month_start, payment_method, channel)
HAVING count(*) > 0
