SELECT * REPLACE (CASE WHEN NOT picked THEN processing_time_ms END AS processing_time_ms)
FROM (
    SELECT * EXCLUDE (ingested_at),
           row_number() OVER (ORDER BY md5('42:nulls:' || row_no), row_no)
               <= round_even(count(*) OVER () / 100, 0) AS picked
    FROM raw_details
)
