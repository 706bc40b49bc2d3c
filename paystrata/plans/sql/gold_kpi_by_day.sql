-- uses: layers
SELECT transaction_date, total_transactions, total_amount, revenue, success_rate,
       avg_processing_time_ms
FROM kpis WHERE grain = 'day'
