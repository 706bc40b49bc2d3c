WITH spoiled AS (
    SELECT row_no, false AS is_copy, transaction_id,
           if(row_number() OVER (ORDER BY md5('42:orphan:' || row_no), row_no) <= 15,
              'U_MISSING', user_id) AS user_id,
           if(row_number() OVER (ORDER BY md5('42:negate:' || row_no), row_no) <= 10,
              -amount, amount) AS amount,
           status, created_at
    FROM raw_transactions
)
SELECT * FROM spoiled
UNION ALL
SELECT * REPLACE (true AS is_copy) FROM spoiled
QUALIFY row_number() OVER (ORDER BY md5('42:copy:' || row_no), row_no) <= 8
