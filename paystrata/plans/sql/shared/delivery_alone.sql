-- The delivery's records in place of the raw tables.
raw_users AS (
    SELECT row_no, user_id, name, email, created_at, ingested_at
    FROM csv_records WHERE feed = 'users'
),
raw_transactions AS (SELECT * FROM csv_records WHERE feed = 'transactions'),
raw_details AS (SELECT * FROM csv_records WHERE feed = 'transaction_details')
