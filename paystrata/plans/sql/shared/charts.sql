-- The points of every chart, on the dashboard or in the report.
all_points (chart, label, sublabel, value) AS (
    SELECT 'monthly_transactions', mes, NULL, total_transactions::DOUBLE FROM months
    UNION ALL
    SELECT 'monthly_success_rate', mes, NULL, success_rate FROM months
    UNION ALL
    SELECT unnest(['method_transactions', 'method_success_pct', 'method_amount']), payment_method,
           NULL, unnest([total_transactions, 100 * success_rate, total_amount])
    FROM kpis WHERE grain = 'payment_method'
    UNION ALL
    SELECT unnest(['channel_success_rate', 'channel_latency_ms']), channel,
           NULL, unnest([success_rate, avg_processing_time_ms])
    FROM kpis WHERE grain = 'channel'
    UNION ALL
    SELECT 'friction', payment_method, channel, success_rate
    FROM cells_by_failure WHERE channel IS NOT NULL
    UNION ALL
    SELECT 'top_user_revenue', user_id, user_name, revenue
    FROM users_by_revenue WHERE position <= 10
),
points AS (SELECT * FROM all_points WHERE label IS NOT NULL AND value IS NOT NULL)
