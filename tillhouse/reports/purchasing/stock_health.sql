-- uses: stock_lines, product_demand, first_receipt_date, last_receipt_date, open_purchase_orders
SELECT
    company, productkey, ohqty, stock_usd, prov_usd, l3m_sales_qty, ytd_sales_qty, l3m_receipt_qty,
    coalesce(open_po_qty, 0) AS open_po_qty, frd, lrd,
    l3m_sales_qty::DOUBLE / nullif(ohqty + l3m_sales_qty, 0) AS sell_through,
    ytd_sales_qty::DOUBLE / nullif((DATE '2026-10-31' - if(frd < DATE '2026-02-01', DATE '2026-02-01', frd)) / 7, 0)
        AS avg_weekly_sales,
    ohqty / nullif(avg_weekly_sales, 0) AS weeks_of_cover
FROM (
    SELECT
        company, productkey, sum(total_stk_qty)::DECIMAL(28, 4) AS ohqty,
        sum(total_stk_usd)::DECIMAL(28, 4) AS stock_usd, sum(total_prov_usd)::DECIMAL(28, 4) AS prov_usd
    FROM stock_lines
    WHERE feed = 'current' AND storetype NOT IN ('InterCompany', 'Demo', 'Defective', 'Ticketing', 'RTV')
    GROUP BY ALL
)
LEFT JOIN product_demand USING (company, productkey)
LEFT JOIN first_receipt_date USING (company, productkey)
LEFT JOIN last_receipt_date USING (company, productkey)
LEFT JOIN open_purchase_orders USING (company, productkey)
