SELECT row_no, row_number() OVER (ORDER BY md5('42:audit:' || row_no), row_no)::INTEGER AS position,
       transaction_id, user_id, amount, status, created_at
FROM raw_transactions
QUALIFY position <= 1000
