-- uses: delivery delivery_alone layers
WITH extras AS (
    SELECT feed, file_name, field AS column_name, min(position) AS position
    FROM csv_fields
    WHERE is_header AND field <> '' AND NOT list_contains(CASE feed
        WHEN 'users' THEN ['user_id', 'name', 'email', 'created_at']
        WHEN 'transactions' THEN ['transaction_id', 'user_id', 'amount', 'status', 'created_at']
        WHEN 'transaction_details'
            THEN ['detail_id', 'transaction_id', 'payment_method', 'channel', 'processing_time_ms']
    END, field)
    GROUP BY ALL
),
cells AS (
    SELECT row_no, feed, column_name, value,
           CASE WHEN count(*) FILTER (regexp_full_match(value, '[+-]?\d{1,18}')) OVER whole_column
                     = (SELECT count(*) FROM csv_records r WHERE r.feed = extras.feed) THEN 'bigint'
                WHEN bool_and(is_number) OVER whole_column THEN 'double'
                ELSE 'string'
           END AS stored_type
    FROM csv_fields JOIN extras USING (feed, file_name, position)
    WHERE NOT is_header AND value IS NOT NULL
    WINDOW whole_column AS (PARTITION BY feed, column_name)
)
SELECT row_no, feed, column_name, stored_type,
       if(stored_type = 'string', NULL, TRY_CAST(value AS DOUBLE)) AS number_value,
       if(stored_type = 'string', value, NULL) AS text_value,
       row_no IN (
           SELECT row_no FROM first_users
           UNION ALL SELECT row_no FROM clean_transactions
           UNION ALL SELECT row_no FROM clean_details
       ) AS in_silver
FROM cells
