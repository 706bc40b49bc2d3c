-- The KPI tables in the orders that the insights use.
months AS (
    SELECT strftime(transaction_date, '%Y-%m') AS mes,
           sum(total_transactions)::BIGINT AS total_transactions,
           sum(total_money)::DOUBLE AS total_amount,
           avg(success_rate) AS success_rate
    FROM kpis WHERE grain = 'day'
    GROUP BY mes
),
users_by_revenue AS (
    SELECT row_number() OVER (ORDER BY total_earned DESC, user_id)::INTEGER AS position, *
    FROM kpis WHERE grain = 'user'
),
labels_by_amount AS (
    SELECT row_number() OVER (
               PARTITION BY grain ORDER BY total_money DESC, payment_method, channel
           )::INTEGER AS position,
           (100 * total_money)::DOUBLE / (100 * sum(total_money) OVER (PARTITION BY grain))::DOUBLE
               AS share,
           *
    FROM kpis WHERE grain IN ('payment_method', 'channel')
),
cells_by_failure AS (
    SELECT row_number() OVER (
               ORDER BY failure_rate DESC, total_transactions DESC, payment_method, channel
           )::INTEGER AS position, *
    FROM kpis WHERE grain = 'method_channel'
),
latency_gap AS (
    SELECT first(channel ORDER BY avg_processing_time_ms DESC, channel) AS slowest_channel,
           max(avg_processing_time_ms) AS slowest_ms,
           first(channel ORDER BY avg_processing_time_ms, channel) AS fastest_channel,
           min(avg_processing_time_ms) AS fastest_ms,
           slowest_ms / nullif(fastest_ms, 0) AS ratio
    FROM kpis WHERE grain = 'channel' AND avg_processing_time_ms IS NOT NULL
    HAVING count(*) > 0
)
