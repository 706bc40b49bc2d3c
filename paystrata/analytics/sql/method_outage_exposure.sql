-- uses: layers
SELECT payment_method,
       count(DISTINCT user_id) AS paying_users,
       sum(money)::DOUBLE AS revenue,
       count(DISTINCT user_id) FILTER (captive) AS captive_users,
       sum(if(captive, money, 0))::DOUBLE AS captive_revenue,
       captive_revenue / revenue AS captive_share,
       (max(day_revenue) FILTER (transaction_date IS NOT NULL))::DOUBLE AS peak_day_revenue
FROM (
    SELECT *, count(DISTINCT payment_method) OVER (PARTITION BY user_id) = 1 AS captive,
           sum(money) OVER (PARTITION BY payment_method, transaction_date) AS day_revenue
    FROM facts WHERE paid AND payment_method IS NOT NULL
)
GROUP BY payment_method
