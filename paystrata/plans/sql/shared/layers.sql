-- First records, Silver, payments, facts and the KPI tables. `money` is the amount as a decimal.
first_users AS (
    SELECT * FROM raw_users
    QUALIFY row_no = min(row_no) OVER (PARTITION BY user_id)
),
judged_transactions AS (
    SELECT t.* EXCLUDE (status),
           regexp_replace(lower(t.status), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
               AS outcome,
           coalesce(amount > 0 AND NOT isnan(amount), false) AS amount_ok,
           coalesce(outcome IN ('success', 'failed'), false) AS status_ok,
           u.known IS NOT NULL AS user_ok,
           t.row_no = min(t.row_no) OVER (PARTITION BY transaction_id) AS is_first
    FROM raw_transactions t
    LEFT JOIN (SELECT DISTINCT user_id, true AS known FROM raw_users) u
           ON t.user_id IS NOT DISTINCT FROM u.user_id
),
first_details AS (
    SELECT row_no, detail_id, transaction_id,
           lower(payment_method) AS payment_method,
           lower(channel) AS channel,
           if(isnan(processing_time_ms), NULL, processing_time_ms) AS processing_time_ms,
           ingested_at AS _ingested_at
    FROM raw_details
    QUALIFY row_no = min(row_no) OVER (PARTITION BY detail_id)
),
clean_transactions AS (
    SELECT row_no, transaction_id, user_id, amount, outcome AS status,
           TRY_CAST(created_at AS TIMESTAMP) AS created_at,
           ingested_at AS _ingested_at,
           TRY_CAST(amount AS DECIMAL(18, 2)) AS money
    FROM judged_transactions
    WHERE is_first AND amount_ok AND status_ok AND user_ok
),
clean_details AS (
    SELECT d.* FROM first_details d
    SEMI JOIN clean_transactions t ON d.transaction_id IS NOT DISTINCT FROM t.transaction_id
),
payments AS (
    SELECT *, status = 'success' AS paid, if(paid, money, 0) AS earned
    FROM clean_transactions
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
),
facts AS (
    SELECT detail_id, transaction_id, user_id, name AS user_name, email AS user_email, amount,
           status, t.created_at AS transaction_at, CAST(transaction_at AS DATE) AS transaction_date,
           payment_method, channel, processing_time_ms, t._ingested_at,
           money, status = 'success' AS paid, if(paid, money, 0) AS earned
    FROM first_details
    JOIN clean_transactions t USING (transaction_id)
    JOIN first_users USING (user_id)
),
kpis AS (
    SELECT CASE grouping(user_id, payment_method, channel, transaction_date)
               WHEN 15 THEN 'overall' WHEN 7 THEN 'user' WHEN 11 THEN 'payment_method'
               WHEN 13 THEN 'channel' WHEN 9 THEN 'method_channel' WHEN 14 THEN 'day'
           END AS grain,
           user_id, user_name, user_email, payment_method, channel, transaction_date,
           count(DISTINCT transaction_id) AS total_transactions,
           count(DISTINCT user_id) AS total_users,
           sum(money) AS total_money,
           sum(earned) AS total_earned,
           total_money::DOUBLE AS total_amount,
           total_earned::DOUBLE AS revenue,
           (100 * total_money)::DOUBLE / (100 * count(*)) AS avg_ticket,
           count(*) FILTER (paid) / nullif(total_transactions, 0) AS success_rate,
           count(*) FILTER (NOT paid) / nullif(total_transactions, 0) AS failure_rate,
           avg(processing_time_ms) AS avg_processing_time_ms,
           quantile_cont(processing_time_ms, 0.5) AS median_processing_time_ms,
           min(transaction_at) AS first_transaction_at,
           max(transaction_at) AS last_transaction_at
    FROM facts
    GROUP BY GROUPING SETS (
        (), (user_id, user_name, user_email), (payment_method), (channel),
        (payment_method, channel), (transaction_date)
    )
)
