-- uses: stock_lines, last_receipt_date, expected_orders
SELECT
    s.*, lrd, coalesce(on_order, 0)::DECIMAL(28, 4) AS open_po_qty,
    if(
        p.productlifecyclestateid <> '3' AND lrd <= DATE '2026-08-02' AND prov_usd <> 0 AND open_po_qty = 0
            AND (ohqty >= 5 OR stock_usd >= 200),
        'YES', 'NO'
    ) AS recommendation
FROM (
    SELECT
        company, productkey, sum(total_stk_qty)::DECIMAL(28, 4) AS ohqty,
        sum(total_stk_usd)::DECIMAL(28, 4) AS stock_usd, sum(total_prov_usd)::DECIMAL(28, 4) AS prov_usd
    FROM stock_lines
    WHERE feed = 'current' AND storetype NOT IN ('InterCompany', 'Demo', 'Defective')
    GROUP BY ALL
) s
LEFT JOIN last_receipt_date USING (company, productkey)
LEFT JOIN (
    SELECT company, productkey, sum(remainpurchphysical) AS on_order
    FROM expected_orders
    WHERE storetype NOT IN ('InterCompany', 'Demo', 'Defective')
    GROUP BY ALL
) USING (company, productkey)
LEFT JOIN dimproduct p ON p.productkey = s.productkey AND upper(p.companyid) = s.company
