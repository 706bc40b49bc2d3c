WITH picked AS (
    SELECT user_id FROM (SELECT DISTINCT user_id FROM raw_users WHERE user_id IS NOT NULL)
    QUALIFY row_number() OVER (ORDER BY md5('42:users:' || user_id), user_id)
            <= round_even(count(*) OVER () / 10, 0)
),
history AS (SELECT * FROM raw_transactions SEMI JOIN picked USING (user_id))
SELECT 'users' AS table_name, row_no, user_id AS record_id
FROM raw_users SEMI JOIN picked USING (user_id)
UNION ALL
SELECT 'transactions', row_no, transaction_id FROM history
UNION ALL
SELECT 'transaction_details', row_no, detail_id
FROM raw_details SEMI JOIN history USING (transaction_id)
