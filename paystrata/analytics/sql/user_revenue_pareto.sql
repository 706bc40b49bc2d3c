-- uses: layers rankings
SELECT user_id, revenue, position::BIGINT AS position,
       (1 + 10 * (position - 1) // count(*) OVER ())::INTEGER AS decile,
       (100 * sum(total_earned) OVER (ORDER BY position))::DOUBLE
           / nullif(100 * sum(total_earned) OVER (), 0)::DOUBLE AS cumulative_share
FROM users_by_revenue
