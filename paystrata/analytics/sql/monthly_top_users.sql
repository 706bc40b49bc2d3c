-- uses: layers
WITH places AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY income DESC, user_id) AS place,
           income::DOUBLE / (sum(income) OVER (PARTITION BY month_start))::DOUBLE AS month_share
    FROM (
        SELECT date_trunc('month', transaction_at)::DATE AS month_start, user_id,
               sum(money) AS income
        FROM facts WHERE paid AND transaction_at IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this.month_start, this.user_id, this.place::INTEGER AS position,
       this.income::DOUBLE AS revenue, this.month_share, earlier.place AS previous_position
FROM places this
LEFT JOIN places earlier
       ON earlier.user_id = this.user_id
      AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
WHERE this.place <= 10
