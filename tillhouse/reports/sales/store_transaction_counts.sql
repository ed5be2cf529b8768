-- uses: sales_lines
SELECT
    trans_day, company, locationkey,
    count(DISTINCT transactionid) AS receipts,
    count(DISTINCT custaccount) AS customers,
    sum(qty)::DECIMAL(28, 4) AS units,
    sum(netsales * rate)::DECIMAL(28, 8) AS sales_usd,
    units::DOUBLE / receipts AS units_per_receipt,
    sales_usd::DOUBLE / receipts AS usd_per_receipt
FROM (SELECT DISTINCT * FROM sales_lines)
GROUP BY trans_day, company, locationkey
