-- uses: layers
WITH attempts AS (
    SELECT *, row_number()
                  OVER (PARTITION BY user_id, amount ORDER BY created_at, transaction_id) AS nth
    FROM payments
),
followed AS (
    SELECT f.transaction_id, f.user_id, f.amount, f.created_at AS failed_at,
           s.transaction_id AS next_id, s.nth - f.nth - 1 AS others,
           date_diff('second', f.created_at, s.created_at) AS wait
    FROM (FROM attempts WHERE NOT paid) f
    ASOF LEFT JOIN (FROM attempts WHERE paid) s
        ON s.user_id = f.user_id AND s.amount = f.amount AND f.nth < s.nth
)
SELECT transaction_id, user_id, amount, failed_at,
       CASE WHEN wait <= 1800 THEN next_id END AS recovered_by,
       CASE WHEN wait <= 1800 THEN wait END AS seconds_to_recover,
       CASE WHEN wait <= 1800 THEN others END AS further_failures
FROM followed
