-- The raw users and transactions followed by the delivery's. `row_no` becomes [source, row_no].
earlier_users AS (SELECT * FROM raw_users),
earlier_transactions AS (SELECT * FROM raw_transactions),
raw_users AS (
    SELECT [0, row_no] AS row_no, user_id, name, email FROM earlier_users
    UNION ALL
    SELECT [1, row_no], user_id, name, email FROM csv_records WHERE feed = 'users'
),
raw_transactions AS (
    SELECT * REPLACE ([0, row_no] AS row_no) FROM earlier_transactions
    UNION ALL BY NAME
    SELECT * REPLACE ([1, row_no] AS row_no) FROM csv_records WHERE feed = 'transactions'
)
