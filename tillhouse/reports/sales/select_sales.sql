-- uses: sales_lines
SELECT recid, transactionid, trans_day, company, locationkey, productkey, qty, netsales
FROM sales_lines
