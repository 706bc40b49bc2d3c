-- uses: layers
SELECT *, rows_in - rows_out AS discarded
FROM (
    VALUES ('users', (SELECT count(*) FROM raw_users), (SELECT count(*) FROM first_users)),
           ('transactions', (SELECT count(*) FROM raw_transactions),
                            (SELECT count(*) FROM clean_transactions)),
           ('transaction_details', (SELECT count(*) FROM raw_details),
                                   (SELECT count(*) FROM clean_details))
) AS counts (table_name, rows_in, rows_out)
