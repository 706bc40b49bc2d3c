-- uses: layers rankings
SELECT * FROM months
