-- uses: ledger_lines
SELECT
    company, warehouseid, finyear, sourcemovement,
    coalesce(sum(netqty) FILTER (netqty > 0), 0)::DECIMAL(28, 4) AS qty_in,
    coalesce(sum(netqty) FILTER (netqty < 0), 0)::DECIMAL(28, 4) AS qty_out,
    sum(netcost * rate)::DECIMAL(28, 8) AS netcost_usd
FROM ledger_lines
WHERE right(warehouseid, 2) IN ('90', '99') OR left(warehouseid, 3) = '491'
GROUP BY ALL
