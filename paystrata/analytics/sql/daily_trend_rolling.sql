-- uses: layers
WITH calendar AS (
    SELECT unnest(
               generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)
           )::DATE AS transaction_date
    FROM facts
),
days AS (
    SELECT transaction_date, count(DISTINCT transaction_id) AS n,
           coalesce(sum(earned), 0) AS income, count(*) FILTER (paid) AS successes
    FROM calendar LEFT JOIN facts USING (transaction_date)
    GROUP BY ALL
),
weeks AS (
    SELECT transaction_date, n AS total_transactions, income::DOUBLE AS revenue,
           (sum(n) OVER week)::BIGINT AS transactions_7d,
           (sum(income) OVER week)::DOUBLE AS revenue_7d,
           sum(successes) OVER week / nullif(transactions_7d, 0) AS success_rate_7d,
           (sum(income) OVER month)::DOUBLE AS revenue_mtd
    FROM days
    WINDOW week AS (ORDER BY transaction_date ROWS 6 PRECEDING),
           month AS (PARTITION BY last_day(transaction_date) ORDER BY transaction_date)
)
SELECT * EXCLUDE (revenue_mtd),
       transactions_7d / nullif(lag(transactions_7d, 7) OVER (ORDER BY transaction_date), 0)
           AS week_ratio,
       revenue_mtd
FROM weeks
