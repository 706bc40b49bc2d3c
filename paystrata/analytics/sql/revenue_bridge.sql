-- uses: layers
WITH user_months AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS month_start, sum(money) AS now,
           month_start = min(month_start) OVER (PARTITION BY user_id) AS is_new
    FROM payments WHERE paid
    GROUP BY user_id, month_start
),
carried AS (
    SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, now AS earlier
    FROM user_months
)
SELECT month_start,
       coalesce(sum(earlier), 0)::DOUBLE AS previous_revenue,
       sum(if(is_new, now, 0))::DOUBLE AS from_new,
       sum(if(earlier IS NULL AND NOT is_new, now, 0))::DOUBLE AS from_returned,
       sum(if(now > earlier, now - earlier, 0))::DOUBLE AS from_growing,
       sum(if(now < earlier, earlier - now, 0))::DOUBLE AS lost_to_shrinking,
       sum(if(now IS NULL, earlier, 0))::DOUBLE AS lost_to_lapsed,
       coalesce(sum(now), 0)::DOUBLE AS revenue
FROM user_months FULL JOIN carried USING (user_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM user_months)
GROUP BY month_start
