-- uses: layers
WITH arrivals AS (
    SELECT ingested_at::DATE AS load_date,
           CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                THEN TRY_CAST(created_at AS TIMESTAMP)
           END AS made_at,
           (epoch_us(ingested_at) - epoch_us(made_at)) / 1e6 / 3600 AS delay
    FROM judged_transactions
    WHERE is_first AND transaction_id IS NOT NULL
)
SELECT load_date,
       count(*) AS transactions,
       count(*) - count(made_at) AS unreadable,
       count(*) FILTER (delay > 24) AS late,
       count(DISTINCT made_at::DATE) FILTER (delay > 24) AS reopened_days,
       median(delay) AS median_delay_hours,
       max(delay) AS max_delay_hours
FROM arrivals
GROUP BY load_date
