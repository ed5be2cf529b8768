-- uses: sales_lines, stock_lines, classify_stock_level
SELECT
    'sales' AS kind, trans_day, company, warehouseid, productkey, primaryvendorid AS supplier, sales_level,
    finyear, department, vendorgroup,
    sum(qty)::DECIMAL(28, 4) AS qty_sold,
    sum(netsales)::DECIMAL(28, 4) AS netsales,
    sum(netsales * rate)::DECIMAL(28, 8) AS sales_usd,
    sum(cost * rate)::DECIMAL(28, 8) AS cost_usd,
    sum(ltclaimamount * rate)::DECIMAL(28, 8) AS claim_usd,
    sum(margin * rate)::DECIMAL(28, 8) AS margin_usd,
    0 AS oh_qty, 0 AS oh_usd, 0 AS prov_usd
FROM sales_lines
WHERE trans_day >= DATE '2024-02-01'
GROUP BY ALL
UNION ALL
SELECT
    'stock', DATE '2026-10-31', s.company, s.warehouseid, s.productkey, s.supplier, classed.sales_level,
    '2026-27', upper(p.hir1), p.vendorgroup,
    0, 0, 0, 0, 0, 0,
    sum(s.total_stk_qty)::DECIMAL(28, 4), sum(s.total_stk_usd)::DECIMAL(28, 4), sum(s.total_prov_usd)::DECIMAL(28, 4)
FROM stock_lines s
JOIN classify_stock_level classed USING (lineid)
LEFT JOIN dimproduct p ON p.productkey = s.productkey AND upper(p.companyid) = s.company
GROUP BY ALL
