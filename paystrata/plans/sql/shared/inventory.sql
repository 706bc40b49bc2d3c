-- Rows and money in each Silver and Gold table.
inventory (layer, table_name, row_count, column_count, amount_sum) AS (
    SELECT 'silver', 'users', count(*), 5, NULL::DOUBLE FROM first_users
    UNION ALL
    SELECT 'silver', 'transactions', count(*), 6, sum(money)::DOUBLE FROM clean_transactions
    UNION ALL
    SELECT 'silver', 'transaction_details', count(*), 6, NULL FROM clean_details
    UNION ALL
    SELECT 'gold', 'gold_transactions_enriched', count(*), 13, sum(money)::DOUBLE FROM facts
    UNION ALL
    SELECT 'gold', if(grain = 'overall', 'gold_kpi_', 'gold_kpi_by_') || grain,
           count(total_transactions), width, sum(total_money)::DOUBLE
    FROM (
        VALUES ('overall', 9), ('user', 11), ('payment_method', 8), ('channel', 8),
               ('method_channel', 7), ('day', 6)
    ) AS tables (grain, width)
    LEFT JOIN kpis USING (grain)
    GROUP BY grain, width
)
