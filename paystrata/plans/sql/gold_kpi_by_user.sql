-- uses: layers
SELECT user_id, user_name, user_email, total_transactions, total_amount, avg_ticket, success_rate,
       revenue, first_transaction_at, last_transaction_at,
       last_transaction_at::DATE - first_transaction_at::DATE AS lifetime_days
FROM kpis WHERE grain = 'user'
