-- uses: layers
SELECT payment_method, 100 * success_rate AS success_pct,
       row_number() OVER (ORDER BY success_rate, payment_method)::INTEGER AS position
FROM kpis WHERE grain = 'payment_method'
