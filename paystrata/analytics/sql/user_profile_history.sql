-- uses: layers
WITH openers AS (
    SELECT user_id, row_no, name, email, max(ingested_at) OVER earlier AS valid_from
    FROM raw_users
    WHERE user_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY user_id ORDER BY row_no)
    QUALIFY [name, email] IS DISTINCT FROM lag([name, email]) OVER earlier
),
versions AS (
    SELECT user_id, (row_number() OVER earlier)::INTEGER AS version, name, email, valid_from,
           lead(valid_from) OVER earlier AS valid_to
    FROM openers
    WINDOW earlier AS (PARTITION BY user_id ORDER BY row_no)
)
SELECT v.*, count(p.user_id) AS payments, coalesce(sum(earned), 0)::DOUBLE AS revenue
FROM versions v
LEFT JOIN payments p
       ON p.user_id = v.user_id
      AND (version = 1 OR p.created_at >= valid_from)
      AND (valid_to IS NULL OR p.created_at < valid_to)
GROUP BY ALL
