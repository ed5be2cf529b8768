-- uses: sales_lines
SELECT
    recid, transactionid, trans_day, company, warehouseid, productid, subclass, vendorgroup AS itemgroupname,
    primaryvendorid AS supplier, sales_level, qty,
    (netsales::DECIMAL(28, 4) * rate)::DECIMAL(28, 8) AS sales_usd,
    (cost::DECIMAL(28, 4) * rate)::DECIMAL(28, 8) AS cost_usd,
    (ltclaimamount::DECIMAL(28, 4) * rate)::DECIMAL(28, 8) AS claim_usd,
    (margin * rate)::DECIMAL(28, 8) AS margin_usd,
    margin::DOUBLE / nullif(netsales, 0)::DOUBLE AS margin_ratio
FROM sales_lines
WHERE trans_day BETWEEN DATE '2026-09-01' AND DATE '2026-09-10'
