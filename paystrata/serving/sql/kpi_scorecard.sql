-- uses: layers
FROM (
    SELECT format('{:,}', total_transactions) AS total_transactions,
           format('{:,}', total_users) AS total_users,
           format('${:,}', round_even(total_amount, 0)::BIGINT) AS total_amount,
           format('{:.1f}%', 100 * success_rate) AS success_rate,
           format('${:,}', round_even(avg_ticket, 0)::BIGINT) AS avg_amount,
           format('${:,}', round_even(revenue, 0)::BIGINT) AS total_amount_success,
           format('{} ms', round_even(avg_processing_time_ms, 0)::BIGINT) AS avg_processing_time_ms,
           first_transaction_at::DATE || ' → ' || last_transaction_at::DATE AS period
    FROM kpis WHERE grain = 'overall'
) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
