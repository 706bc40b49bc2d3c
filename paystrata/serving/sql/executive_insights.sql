-- uses: layers rankings
SELECT 'friction' AS insight,
       max(coalesce(payment_method, '?') || ' + ' || coalesce(channel, '?')) AS subject,
       max(failure_rate) AS value
FROM cells_by_failure WHERE position = 1
UNION ALL
SELECT 'latency_gap',
       max(coalesce(slowest_channel, '?') || ' vs ' || coalesce(fastest_channel, '?')), max(ratio)
FROM latency_gap
UNION ALL
SELECT 'user_concentration', 'top 50',
       (sum(total_earned) FILTER (position <= 50))::DOUBLE / nullif(sum(total_earned), 0)::DOUBLE
FROM users_by_revenue
UNION ALL
SELECT 'method_concentration',
       max(array_to_string([
           upper(run[1]) || run[2:]
           FOR run IN regexp_extract_all(coalesce(payment_method, '?'), '\pL+|\PL+')
       ], '')),
       max(share)
FROM labels_by_amount WHERE grain = 'payment_method' AND position = 1
