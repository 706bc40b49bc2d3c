-- uses: through_csv layers
WITH kept (feed, silver_rows, in_gold) AS (
    SELECT 'users', (SELECT count(*) FROM first_users), count(DISTINCT user_id) FROM facts
    UNION ALL
    SELECT 'transactions', (SELECT count(*) FROM clean_transactions), count(DISTINCT transaction_id)
    FROM facts
    UNION ALL
    SELECT 'transaction_details', (SELECT count(*) FROM clean_details), count(*) FROM facts
)
SELECT feed, count(row_no) AS bronze_rows,
       count(*) FILTER (regexp_matches(array_to_string(texts, ''), '[\r\n]')) AS multiline_rows,
       coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_length,
       silver_rows, bronze_rows - silver_rows AS discarded, in_gold
FROM kept LEFT JOIN sent USING (feed)
GROUP BY feed, silver_rows, in_gold
