-- uses: layers rankings
WITH figures (insight, figure, subject, value) AS (
    SELECT 'friction', unnest(['failure_rate', 'total_transactions', 'global_failure_rate']),
           max(coalesce(payment_method, '?') || ' + ' || coalesce(channel, '?')),
           unnest([
               max(failure_rate), max(total_transactions),
               (SELECT 1 - success_rate FROM kpis WHERE grain = 'overall')
           ])
    FROM cells_by_failure WHERE position = 1
    UNION ALL
    SELECT 'latency_gap', unnest(['slowest_ms', 'fastest_ms', 'ratio']),
           max(coalesce(slowest_channel, '?') || ' vs ' || coalesce(fastest_channel, '?')),
           unnest([max(slowest_ms), max(fastest_ms), max(ratio)])
    FROM latency_gap
    UNION ALL
    SELECT 'method_concentration', unnest(['total_amount', 'share_pct', 'success_rate']),
           max(array_to_string([
               upper(run[1]) || run[2:]
               FOR run IN regexp_extract_all(coalesce(payment_method, '?'), '\pL+|\PL+')
           ], '')),
           unnest([max(total_amount), 100 * max(share), max(success_rate)])
    FROM labels_by_amount WHERE grain = 'payment_method' AND position = 1
    UNION ALL
    SELECT 'user_concentration', 'top_users_share', 'top 50',
           (sum(total_earned) FILTER (position <= 50))::DOUBLE / nullif(sum(total_earned), 0)::DOUBLE
    FROM users_by_revenue
)
SELECT *,
       CASE WHEN figure LIKE '%rate' THEN format('{:.1f}%', 100 * value)
            WHEN figure LIKE '%ms' THEN format('{} ms', round_even(value, 0)::BIGINT)
            WHEN figure = 'ratio' THEN format('{:.1f}×', value)
            WHEN figure = 'total_amount' THEN format('${:,}', round_even(value, 0)::BIGINT)
            WHEN figure = 'share_pct' THEN format('{}%', round_even(value, 0)::BIGINT)
            WHEN figure = 'top_users_share' THEN format('{}%', round_even(100 * value, 0)::BIGINT)
            ELSE value::BIGINT::VARCHAR
       END AS shown
FROM figures
