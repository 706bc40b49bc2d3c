-- The raw tables as they come back from CSV files: null tokens and infinite numbers are null.
null_tokens (tokens) AS (
    SELECT [
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]
),
sent AS (
    SELECT feed, row_no, ingested_at, if(isfinite(number), number, NULL) AS number,
           [if(list_contains(tokens, text), NULL, text) FOR text IN texts] AS texts
    FROM null_tokens, (
        SELECT 'users' AS feed, row_no, ingested_at, NULL::DOUBLE AS number,
               [user_id, name, email, created_at] AS texts
        FROM raw_users
        UNION ALL
        SELECT 'transactions', row_no, ingested_at, amount,
               [transaction_id, user_id, status, created_at]
        FROM raw_transactions
        UNION ALL
        SELECT 'transaction_details', row_no, ingested_at, processing_time_ms,
               [detail_id, transaction_id, payment_method, channel]
        FROM raw_details
    )
),
raw_users (row_no, ingested_at, user_id, name, email) AS (
    SELECT row_no, ingested_at, texts[1], texts[2], texts[3] FROM sent WHERE feed = 'users'
),
raw_transactions (row_no, ingested_at, amount, transaction_id, user_id, status, created_at) AS (
    SELECT row_no, ingested_at, number, texts[1], texts[2], texts[3], texts[4]
    FROM sent WHERE feed = 'transactions'
),
raw_details (
    row_no, ingested_at, processing_time_ms, detail_id, transaction_id, payment_method, channel
) AS (
    SELECT row_no, ingested_at, number, texts[1], texts[2], texts[3], texts[4]
    FROM sent WHERE feed = 'transaction_details'
)
