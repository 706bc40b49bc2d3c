-- uses: layers inventory
SELECT * EXCLUDE (layer) FROM inventory WHERE layer = 'gold'
