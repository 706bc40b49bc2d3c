-- uses: layers
WITH verdicts (table_name, row_no, record_id, reason) AS (
    SELECT 'users', row_no, user_id, 'duplicate' FROM raw_users ANTI JOIN first_users USING (row_no)
    UNION ALL
    SELECT 'transactions', row_no, transaction_id,
           CASE WHEN NOT is_first THEN 'duplicate'
                WHEN NOT amount_ok THEN 'bad_amount'
                WHEN NOT status_ok THEN 'bad_status'
                WHEN NOT user_ok THEN 'unknown_user'
           END
    FROM judged_transactions
    UNION ALL
    SELECT 'transaction_details', row_no, detail_id,
           CASE WHEN row_no NOT IN (SELECT row_no FROM first_details) THEN 'duplicate'
                WHEN NOT EXISTS (
                    FROM raw_transactions t
                    WHERE t.transaction_id IS NOT DISTINCT FROM d.transaction_id
                ) THEN 'unknown_transaction'
                WHEN row_no NOT IN (SELECT row_no FROM clean_details) THEN 'rejected_transaction'
           END
    FROM raw_details d
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
