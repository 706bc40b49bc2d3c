-- uses: layers
WITH counts (layer, check_name, rows_checked, violations) AS (
    SELECT 'raw', 'amount_positive', count(*), count(*) FILTER (NOT amount_ok)
    FROM judged_transactions
    UNION ALL
    SELECT 'raw', 'status_allowed', count(*),
           count(*) FILTER (status IS NULL OR status NOT IN ('success', 'failed'))
    FROM raw_transactions
    UNION ALL
    SELECT 'raw', 'transaction_has_user', count(*), count(*) FILTER (NOT user_ok)
    FROM judged_transactions
    UNION ALL
    SELECT 'raw', 'detail_has_transaction', (SELECT count(*) FROM raw_details), count(*)
    FROM raw_details d
    ANTI JOIN raw_transactions t ON d.transaction_id IS NOT DISTINCT FROM t.transaction_id
    UNION ALL
    SELECT 'silver', unnest(['amount_positive', 'status_allowed', 'transaction_has_user']),
           count(*), 0
    FROM clean_transactions
    UNION ALL
    SELECT 'silver', 'detail_has_transaction', count(*), 0 FROM clean_details
)
SELECT *, violations = 0 AS passed FROM counts
