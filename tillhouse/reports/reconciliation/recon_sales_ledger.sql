-- uses: sales_lines, ledger_lines
SELECT
    trans_day, company, locationkey, productkey,
    coalesce(sum(qty) FILTER (side = 'sales'), 0)::DECIMAL(28, 4) AS qty_sold,
    coalesce(sum(qty) FILTER (side = 'ledger'), 0)::DECIMAL(28, 4) AS qty_issued,
    (qty_sold - qty_issued)::DECIMAL(28, 4) AS qty_var,
    coalesce(sum(cost) FILTER (side = 'sales'), 0)::DECIMAL(28, 4) AS cost_sold,
    coalesce(sum(cost) FILTER (side = 'ledger'), 0)::DECIMAL(28, 4) AS cost_issued,
    (cost_sold - cost_issued)::DECIMAL(28, 4) AS cost_var,
    if(count(DISTINCT side) = 2, 'both', min(side)) AS found_in
FROM (
    SELECT 'sales' AS side, recid, trans_day, company, locationkey, productkey, producttype, qty, cost
    FROM sales_lines
    UNION
    SELECT 'ledger', recid, trans_day, company, locationkey, productkey, producttype, -netqty, -netcost
    FROM ledger_lines
    WHERE sourcemovement = 'Sales'
)
WHERE producttype = '0' AND trans_day <= DATE '2026-10-31'
GROUP BY trans_day, company, locationkey, productkey
HAVING abs(qty_var) > 0.99 OR abs(cost_var) > 0.99
