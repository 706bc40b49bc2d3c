-- uses: layers
WITH calendar AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))
               AS day
    FROM payments
),
week AS (
    SELECT (n // 24 + 1)::INTEGER AS weekday, (n % 24)::INTEGER AS hour_of_day
    FROM range(168) AS hours (n)
)
SELECT weekday, hour_of_day,
       count(paid) AS payments,
       coalesce(sum(money), 0)::DOUBLE AS total_amount,
       count(*) FILTER (NOT paid) / nullif(count(paid), 0) AS failure_rate,
       count(paid) / (SELECT nullif(count(*), 0) FROM calendar WHERE isodow(day) = weekday)
           AS avg_per_day
FROM week LEFT JOIN payments ON isodow(created_at) = weekday AND hour(created_at) = hour_of_day
GROUP BY weekday, hour_of_day
