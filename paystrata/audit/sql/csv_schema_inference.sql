-- uses: delivery
WITH files AS (
    SELECT feed, file_name, count(DISTINCT row_no) FILTER (NOT is_header) AS records
    FROM csv_fields GROUP BY ALL
)
SELECT feed, file_name, position,
       max(field) FILTER (is_header) AS column_name,
       CASE WHEN records = 0 THEN 'string'
            WHEN records = count(*) FILTER (
                NOT is_header AND regexp_full_match(value, '[+-]?\d{1,18}')
            ) THEN 'bigint'
            WHEN count(*) FILTER (NOT is_header AND NOT is_number) = 0 THEN 'double'
            ELSE 'string'
       END AS inferred_type,
       records,
       records - count(value) FILTER (NOT is_header) AS null_count
FROM csv_fields JOIN files USING (feed, file_name)
GROUP BY feed, file_name, position, records
HAVING bool_or(is_header)
