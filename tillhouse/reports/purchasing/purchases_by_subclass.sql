-- uses: ledger_lines
SELECT
    trans_day, company, locationkey, productkey, vendorid, itemgroupid, finyear, store_warehouseid AS warehouseid,
    productid, vendorname, vendorgroup,
    sum(netqty)::DECIMAL(28, 4) AS qty_purchased,
    sum(netcost * rate)::DECIMAL(28, 8) AS cost_usd
FROM ledger_lines
WHERE purchasetype = 'Purchase Order' AND subclass = 'IPHONE' AND year(trans_day) >= 2021 AND month(trans_day) >= 9
GROUP BY ALL
