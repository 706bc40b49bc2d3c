-- uses: layers
SELECT payment_method, total_transactions, total_amount, avg_ticket, success_rate, failure_rate,
       avg_processing_time_ms, median_processing_time_ms
FROM kpis WHERE grain = 'payment_method'
