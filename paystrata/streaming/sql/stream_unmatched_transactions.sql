SELECT row_no, transaction_id, user_id, ingested_at
FROM raw_transactions t
WHERE transaction_id IS NOT NULL AND NOT EXISTS (
    FROM raw_details d
    WHERE d.transaction_id = t.transaction_id
      AND d.ingested_at BETWEEN t.ingested_at - INTERVAL 24 HOUR
                            AND t.ingested_at + INTERVAL 24 HOUR
)
