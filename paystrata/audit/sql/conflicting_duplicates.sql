-- uses: layers
SELECT transaction_id,
       count(*) AS copies,
       count(DISTINCT (user_id, amount, outcome, created_at)) AS versions,
       min(row_no) AS first_row_no,
       concat_ws(
           ',',
           CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
           CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
           CASE WHEN count(DISTINCT [outcome]) > 1 THEN 'status' END,
           CASE WHEN count(DISTINCT [created_at]) > 1 THEN 'created_at' END
       ) AS differing,
       bool_or(valid) AND bool_or(is_first AND NOT valid) AS valid_copy_lost
FROM (SELECT *, amount_ok AND status_ok AND user_ok AS valid FROM judged_transactions)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING versions > 1
