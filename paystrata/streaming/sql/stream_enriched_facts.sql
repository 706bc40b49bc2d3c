-- uses: layers
SELECT detail_id, transaction_id, user_id, user_name, amount, status, transaction_at,
       payment_method, channel, processing_time_ms
FROM facts
