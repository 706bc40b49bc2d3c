-- uses: layers rankings charts
SELECT * FROM points WHERE chart <> 'method_amount'
