-- uses: layers loads
SELECT user_id, total_transactions, total_amount, revenue, success_rate,
       first_transaction_at, last_transaction_at,
       (SELECT max(load) FROM fact_loads f WHERE f.user_id = kpis.user_id) AS last_load
FROM kpis WHERE grain = 'user'
