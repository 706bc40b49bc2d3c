WITH layouts (table_name, names) AS (
    VALUES ('users', ['user_id', 'name', 'email', 'created_at']),
           ('transactions', ['transaction_id', 'user_id', 'amount', 'status', 'created_at']),
           ('transaction_details',
            ['detail_id', 'transaction_id', 'payment_method', 'channel', 'processing_time_ms'])
),
records (table_name, texts) AS (
    SELECT 'users', [user_id, name, email, created_at] FROM raw_users
    UNION ALL
    SELECT 'transactions',
           [transaction_id, user_id, if(isnan(amount), NULL, amount + 0.0)::VARCHAR,
            status, created_at]
    FROM raw_transactions
    UNION ALL
    SELECT 'transaction_details',
           [detail_id, transaction_id, payment_method, channel,
            if(isnan(processing_time_ms), NULL, processing_time_ms + 0.0)::VARCHAR]
    FROM raw_details
),
counts AS (
    SELECT table_name, column_name, text, count(texts) AS n
    FROM (
        SELECT table_name, texts, unnest(names) AS column_name, unnest(texts) AS text
        FROM layouts LEFT JOIN records USING (table_name)
    )
    GROUP BY ALL
)
SELECT table_name, column_name,
       sum(n)::BIGINT AS row_count,
       coalesce(max(n) FILTER (text IS NULL), 0) AS null_count,
       count(text) AS distinct_count,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count,
       (max(length(text)) FILTER (column_name NOT IN ('amount', 'processing_time_ms')))::INTEGER
           AS max_length
FROM counts
GROUP BY table_name, column_name
