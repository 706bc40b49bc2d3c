SELECT 'transactions' AS table_name, row_no, transaction_id AS record_id, user_id AS parent_id
FROM raw_transactions t ANTI JOIN raw_users u ON t.user_id IS NOT DISTINCT FROM u.user_id
UNION ALL
SELECT 'transaction_details', row_no, detail_id, transaction_id
FROM raw_details d
ANTI JOIN raw_transactions t ON d.transaction_id IS NOT DISTINCT FROM t.transaction_id
