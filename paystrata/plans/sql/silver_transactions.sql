-- uses: layers
SELECT * EXCLUDE (row_no, money) FROM clean_transactions
