-- uses: layers rankings
SELECT payment_method, channel, failure_rate, total_transactions,
       (SELECT 1 - success_rate FROM kpis WHERE grain = 'overall') AS global_failure_rate
FROM cells_by_failure WHERE position = 1
