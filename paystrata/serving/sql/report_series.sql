-- uses: layers rankings charts
SELECT * FROM points
WHERE chart NOT IN ('method_transactions', 'method_success_pct', 'channel_success_rate')
