SELECT row_no,
       CASE WHEN COLUMNS('user_id|name|email|created_at') NOT IN (
           '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
           '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       ) THEN COLUMNS('user_id|name|email|created_at') END AS "\0",
       ingested_at
FROM raw_users
