-- uses: layers rankings
SELECT (mes || '-01')::DATE AS mes, total_transactions AS tx, success_rate, total_amount AS amount
FROM months
