-- uses: delivery
SELECT feed, file_name, count(*) AS records,
       count(*) - count(
           CASE feed WHEN 'users' THEN user_id WHEN 'transactions' THEN transaction_id
                     ELSE detail_id END
       ) AS null_ids,
       sum(coalesce(amount, processing_time_ms)::DECIMAL(18, 2))::DOUBLE AS value_sum
FROM csv_records
GROUP BY feed, file_name
