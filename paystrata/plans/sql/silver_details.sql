-- uses: layers
SELECT * EXCLUDE (row_no) FROM clean_details
