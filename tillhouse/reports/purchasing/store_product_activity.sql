-- uses: sales_lines, ledger_lines
SELECT
    company, warehouseid, productkey,
    min(received_on) AS frd,
    (sum(netqty) FILTER (received_on BETWEEN DATE '2026-08-02' AND DATE '2026-10-31'))::DECIMAL(28, 4)
        AS l3m_receipt_qty,
    (sum(qty) FILTER (trans_day >= DATE '2026-08-02'))::DECIMAL(28, 4) AS l3m_sales_qty,
    sum(qty)::DECIMAL(28, 4) AS ytd_sales_qty,
    sum(remainpurchphysical)::DECIMAL(28, 4) AS open_po_qty
FROM (
    SELECT company, warehouseid, productkey, trans_day, qty
    FROM sales_lines WHERE trans_day BETWEEN DATE '2026-02-01' AND DATE '2026-10-31'
    UNION ALL BY NAME
    SELECT company, store_warehouseid AS warehouseid, productkey, trans_day AS received_on, netqty
    FROM ledger_lines WHERE purchasetype = 'Purchase Order'
    UNION ALL BY NAME
    SELECT upper(companyid) AS company, inventlocationid AS warehouseid, productkey, remainpurchphysical
    FROM factpurchaseorder
    WHERE purchstatus = 1 AND purchasetype = 3 AND intercompanyorder = 0 AND ltreceivedstatus <> 2
)
GROUP BY ALL
