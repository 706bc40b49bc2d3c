-- uses: layers
SELECT transaction_id, lag(transaction_id) OVER purchase AS previous_transaction_id,
       user_id, amount, created_at AS charged_at,
       date_diff('second', lag(created_at) OVER purchase, created_at) AS gap_seconds
FROM payments WHERE paid
WINDOW purchase AS (PARTITION BY user_id, amount ORDER BY created_at, transaction_id)
QUALIFY gap_seconds <= 300
