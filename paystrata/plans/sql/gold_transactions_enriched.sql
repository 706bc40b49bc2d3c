-- uses: layers
SELECT * EXCLUDE (money, paid, earned) FROM facts
