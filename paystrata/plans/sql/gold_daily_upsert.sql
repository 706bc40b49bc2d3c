-- uses: layers loads
SELECT transaction_date, total_transactions, total_amount, revenue, success_rate,
       avg_processing_time_ms,
       (SELECT max(load) FROM fact_loads f
        WHERE f.transaction_date IS NOT DISTINCT FROM kpis.transaction_date) AS last_load
FROM kpis WHERE grain = 'day'
