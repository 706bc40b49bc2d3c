-- uses: layers
SELECT payment_method, channel,
       count(*) AS transactions,
       sum(money)::DOUBLE AS amount,
       sum(earned)::DOUBLE AS revenue,
       count(*) FILTER (paid) / count(*) AS success_rate,
       count(*) FILTER (NOT paid) / count(*) AS failure_rate,
       sum(money * (details - 1))::DOUBLE AS overstated_amount
FROM (
    SELECT payment_method, channel, transaction_id, money, earned, paid, count(*) AS details
    FROM facts GROUP BY ALL
)
GROUP BY ALL
