-- uses: layers
WITH bad_days AS (
    SELECT payment_method, transaction_date AS day, count(*) AS n,
           count(*) FILTER (NOT paid) AS failures, sum(money - earned) AS lost
    FROM (SELECT DISTINCT payment_method, transaction_date, transaction_id, paid, money, earned
          FROM facts)
    WHERE payment_method IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
    HAVING n >= 5 AND 10 * failures >= 4 * n
),
starts AS (
    SELECT payment_method, day FROM bad_days
    EXCEPT
    SELECT payment_method, day + 1 FROM bad_days
)
SELECT b.payment_method, s.day AS start_date, max(b.day) AS end_date,
       count(*)::INTEGER AS bad_days, sum(n)::BIGINT AS transactions,
       sum(failures)::BIGINT AS failed, sum(lost)::DOUBLE AS failed_amount
FROM bad_days b ASOF JOIN starts s ON b.payment_method = s.payment_method AND b.day >= s.day
GROUP BY ALL
