-- uses: layers rankings
SELECT position, payment_method, channel, total_transactions, total_amount, success_rate,
       failure_rate, avg_processing_time_ms
FROM cells_by_failure WHERE position <= 10
