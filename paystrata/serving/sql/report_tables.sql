-- uses: layers rankings
WITH sections (section, position, label, transactions, money, ticket, rate, latency) AS (
    SELECT 'method', position, payment_method, total_transactions, total_amount, avg_ticket,
           success_rate, avg_processing_time_ms
    FROM labels_by_amount WHERE grain = 'payment_method'
    UNION ALL
    SELECT 'channel', position, channel, total_transactions, total_amount, NULL,
           success_rate, avg_processing_time_ms
    FROM labels_by_amount WHERE grain = 'channel'
    UNION ALL
    SELECT 'top_users', position, user_name, total_transactions, revenue, avg_ticket,
           success_rate, NULL
    FROM users_by_revenue WHERE position <= 10
)
SELECT section, position, label,
       format('{:,}', transactions) AS total_transactions,
       format('${:,}', round_even(money, 0)::BIGINT) AS amount,
       format('${:,}', round_even(ticket, 0)::BIGINT) AS avg_ticket,
       format('{:.1f}%', 100 * rate) AS success_rate,
       format('{:,}', trunc(latency)::BIGINT) AS avg_processing_time_ms
FROM sections
