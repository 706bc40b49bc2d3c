-- uses: layers
SELECT total_transactions, total_users, total_amount, avg_ticket AS avg_amount,
       revenue AS total_amount_success, success_rate, avg_processing_time_ms,
       first_transaction_at, last_transaction_at
FROM kpis WHERE grain = 'overall'
