-- uses: layers
WITH cells AS (
    SELECT payment_method, channel,
           count(DISTINCT transaction_id) AS n,
           count(DISTINCT transaction_id) FILTER (NOT paid) AS failed,
           1.96::DOUBLE AS z,
           z * sqrt(z * z + 4 * failed * (n - failed) / n) AS margin
    FROM facts
    GROUP BY payment_method, channel
)
SELECT payment_method, channel, n AS transactions, failed, failed / n AS failure_share,
       lower_bound, upper_bound, global_share,
       CASE WHEN lower_bound > global_share THEN 'worse'
            WHEN upper_bound < global_share THEN 'better'
            ELSE 'unclear'
       END AS verdict
FROM (
    SELECT *,
           if(failed = 0, 0, (2 * failed + z * z - margin) / (2 * (n + z * z))) AS lower_bound,
           if(failed = n, 1, (2 * failed + z * z + margin) / (2 * (n + z * z))) AS upper_bound,
           (SELECT count(DISTINCT transaction_id) FILTER (NOT paid) / count(DISTINCT transaction_id)
            FROM facts) AS global_share
    FROM cells
)
