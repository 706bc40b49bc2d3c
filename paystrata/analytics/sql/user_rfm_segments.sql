-- uses: layers
SELECT * EXCLUDE (users),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // users)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // users)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // users)::INTEGER AS m_score,
       concat(r_score, f_score, m_score) AS segment
FROM (
    SELECT user_id,
           (max(max(created_at)::DATE) OVER () - max(created_at)::DATE)::INTEGER AS recency_days,
           count(*) AS frequency, sum(money)::DOUBLE AS monetary, count(*) OVER () AS users
    FROM payments WHERE paid
    GROUP BY user_id
)
