-- uses: layers
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, payment_method,
       count(*) AS facts, count(*) FILTER (NOT paid) AS failed_facts,
       failed_facts / count(*) AS failure_share
FROM (
    SELECT *, date_trunc('hour', transaction_at) - to_hours(unnest(range(6))) AS window_start
    FROM facts WHERE transaction_at IS NOT NULL AND payment_method IS NOT NULL
)
GROUP BY window_start, payment_method
HAVING count(*) >= 5 AND 10 * failed_facts >= 3 * count(*)
