-- uses: layers
SELECT created_at::DATE AS transaction_date,
       count(*) AS silver_transactions,
       sum(money)::DOUBLE AS silver_amount,
       count(*) FILTER (k = 0) AS missing_transactions,
       sum(if(k = 0, money, 0))::DOUBLE AS missing_amount,
       sum(money * greatest(k - 1, 0))::DOUBLE AS repeated_amount,
       sum(money * k)::DOUBLE AS gold_amount
FROM (
    SELECT *, (SELECT count(*) FROM facts f WHERE f.transaction_id = t.transaction_id) AS k
    FROM clean_transactions t
)
GROUP BY ALL
