-- uses: layers inventory
SELECT * EXCLUDE (column_count) FROM inventory
