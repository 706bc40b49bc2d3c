-- uses: layers rankings
SELECT position, user_id, user_name, total_transactions, revenue, avg_ticket, success_rate
FROM users_by_revenue WHERE position <= 10
