WITH loads (feed, load_date) AS (
    SELECT 'users', ingested_at::DATE FROM raw_users
    UNION ALL SELECT 'transactions', ingested_at::DATE FROM raw_transactions
    UNION ALL SELECT 'transaction_details', ingested_at::DATE FROM raw_details
),
calendar AS (
    SELECT unnest(['users', 'transactions', 'transaction_details']) AS feed, load_date
    FROM (
        SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
                   AS load_date
        FROM loads
    )
),
days AS (
    SELECT feed, load_date, count(loads.feed) AS records
    FROM calendar LEFT JOIN loads USING (feed, load_date)
    GROUP BY feed, load_date
)
SELECT *,
       CASE WHEN feed NOT IN (SELECT feed FROM loads) THEN 'missing'
            WHEN usual IS NULL THEN 'unknown'
            WHEN abs(records - usual) <= 4 * sqrt(usual + 1) THEN 'normal'
            WHEN records = 0 THEN 'missing'
            WHEN records < usual * 0.5 THEN 'low'
            WHEN records > usual * 1.5 THEN 'high'
            ELSE 'normal'
       END AS verdict
FROM (
    SELECT *, (SELECT list_avg(list(records ORDER BY e.load_date DESC)[:4]) FROM days e
               WHERE e.feed = d.feed AND e.records > 0 AND e.load_date < d.load_date
                 AND dayofweek(e.load_date) = dayofweek(d.load_date)) AS usual
    FROM days d
)
