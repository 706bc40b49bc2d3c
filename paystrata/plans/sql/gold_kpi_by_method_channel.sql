-- uses: layers
SELECT payment_method, channel, total_transactions, total_amount, success_rate, failure_rate,
       avg_processing_time_ms
FROM kpis WHERE grain = 'method_channel'
