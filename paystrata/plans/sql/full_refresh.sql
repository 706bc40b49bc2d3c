-- uses: delivery delivery_alone layers inventory
SELECT * EXCLUDE (column_count) FROM inventory
UNION ALL
SELECT 'bronze', 'users', count(*), NULL FROM raw_users
UNION ALL
SELECT 'bronze', 'transactions', count(*), sum(amount::DECIMAL(18, 2))::DOUBLE FROM raw_transactions
UNION ALL
SELECT 'bronze', 'transaction_details', count(*), NULL FROM raw_details
