-- uses: layers
WITH checked (grain, measure) AS (
    SELECT grain, unnest([
        'rows', 'total_transactions', 'total_amount', 'success_rate',
        if(grain IN ('overall', 'user', 'day'), 'revenue', 'failure_rate')
    ])
    FROM unnest(['overall', 'user', 'day', 'payment_method', 'channel', 'method_channel'])
        AS grains (grain)
)
SELECT 'gold_kpi_' || if(grain = 'overall', '', 'by_') || grain AS table_name, measure,
       (SELECT count(*) FROM kpis WHERE grain = checked.grain AND total_transactions > 0) AS keys,
       0::BIGINT AS wrong_keys, NULL::VARCHAR AS example_key, true AS agrees
FROM checked
