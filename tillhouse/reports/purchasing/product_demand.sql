-- uses: sales_lines, ledger_lines
SELECT
    company, productkey,
    (sum(qty) FILTER (trans_day >= DATE '2026-08-02'))::DECIMAL(28, 4) AS l3m_sales_qty,
    sum(qty)::DECIMAL(28, 4) AS ytd_sales_qty,
    sum(netqty)::DECIMAL(28, 4) AS l3m_receipt_qty
FROM (
    SELECT * FROM sales_lines WHERE trans_day >= DATE '2026-02-01'
    UNION ALL BY NAME
    SELECT * FROM ledger_lines WHERE trans_day >= DATE '2026-08-02' AND purchasetype = 'Purchase Order'
)
WHERE trans_day <= DATE '2026-10-31' AND storetype NOT IN ('InterCompany', 'Demo', 'Defective', 'Ticketing', 'RTV')
GROUP BY ALL
