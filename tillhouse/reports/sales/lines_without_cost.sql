-- uses: sales_lines
SELECT recid, transactionid, trans_day, company, productkey, locationkey, qty, netsales, cost_it, productid, vendorgroup
FROM sales_lines
WHERE trans_day BETWEEN DATE '2026-02-01' AND DATE '2026-08-31'
    AND cost IS NULL AND company = 'UAE' AND vendorgroup = 'C'
