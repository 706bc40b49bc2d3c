-- The load, from 1 to 3, that completes each fact.
fact_loads AS (
    SELECT f.user_id, f.transaction_date,
           greatest(f._ingested_at, u.ingested_at, d._ingested_at) AS completed_at,
           CASE WHEN completed_at < DATE '2025-01-01' THEN 1
                WHEN completed_at < DATE '2025-03-01' THEN 2
                ELSE 3
           END AS load
    FROM facts f
    JOIN first_users u USING (user_id)
    JOIN first_details d ON f.detail_id IS NOT DISTINCT FROM d.detail_id
)
