-- uses: layers rankings
SELECT coalesce(sum(total_earned) FILTER (position <= 50), 0)::DOUBLE AS top_revenue,
       coalesce(sum(total_earned), 0)::DOUBLE AS total_revenue,
       top_revenue / nullif(total_revenue, 0) AS top_users_share
FROM users_by_revenue
