-- uses: delivery delivery_appended layers
SELECT transaction_id, user_id, amount, status, created_at,
       if(row_no[1] = 0, 'base', 'delivery') AS origin
FROM clean_transactions
