-- uses: layers
SELECT printf('T%07d', row_number() OVER (ORDER BY p.created_at, p.transaction_id))
           AS transaction_id,
       printf('U%05d', dense_rank() OVER (ORDER BY p.user_id)) AS user_id,
       greatest(floor(p.amount / 1000) * 1000, 5000) AS amount,
       if(paid, 'Success', 'Failed') AS status,
       p.created_at + INTERVAL '364 days 2 hours 30 minutes' AS created_at
FROM payments p
