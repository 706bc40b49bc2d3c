-- uses: layers
SELECT payment_method,
       max(success_rate) FILTER (channel = 'api') AS api,
       max(success_rate) FILTER (channel = 'mobile') AS mobile,
       max(success_rate) FILTER (channel = 'web') AS web
FROM kpis
WHERE grain = 'method_channel' AND payment_method IS NOT NULL
  AND channel IN ('api', 'mobile', 'web')
GROUP BY payment_method
