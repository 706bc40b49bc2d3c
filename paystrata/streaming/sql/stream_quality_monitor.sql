-- uses: layers
SELECT ingested_at::DATE AS load_date, count(*) AS records,
       count(*) FILTER (NOT amount_ok) AS bad_amount,
       count(*) FILTER (NOT status_ok) AS bad_status,
       count(*) FILTER (NOT user_ok) AS unknown_user,
       count(*) FILTER (NOT (amount_ok AND status_ok AND user_ok)) AS bad_records,
       bad_records / records AS bad_share
FROM judged_transactions
GROUP BY load_date
