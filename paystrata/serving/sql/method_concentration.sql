-- uses: layers rankings
SELECT payment_method, total_amount, 100 * share AS share_pct, success_rate, position = 1 AS is_top
FROM labels_by_amount WHERE grain = 'payment_method'
