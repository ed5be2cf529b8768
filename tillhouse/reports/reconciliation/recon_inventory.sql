-- uses: stock_by_item
SELECT
    company, warehouseid, vendorid, itemgroupid,
    sum(qty_ledger)::DECIMAL(28, 4) AS qty_ledger,
    sum(usd_ledger)::DECIMAL(28, 8) AS usd_ledger,
    sum(qty_statement)::DECIMAL(28, 4) AS qty_statement,
    sum(usd_statement)::DECIMAL(28, 8) AS usd_statement,
    sum(qty_var)::DECIMAL(28, 4) AS qty_var,
    sum(usd_var)::DECIMAL(28, 8) AS usd_var
FROM stock_by_item
GROUP BY ALL
