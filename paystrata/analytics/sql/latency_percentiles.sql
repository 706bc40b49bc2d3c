-- uses: layers
SELECT payment_method, channel, count(*) AS measured,
       quantile_cont(processing_time_ms, 0.5) AS p50_ms,
       quantile_cont(processing_time_ms, 0.9) AS p90_ms,
       quantile_cont(processing_time_ms, 0.95) AS p95_ms,
       quantile_cont(processing_time_ms, 0.99) AS p99_ms,
       max(processing_time_ms) AS max_ms
FROM facts WHERE processing_time_ms IS NOT NULL
GROUP BY ALL
