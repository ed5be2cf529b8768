-- uses: first_receipt_date, last_receipt_date, sop_base, sales_stock_union, repurchase_after_return
SELECT
    table_name, company, count(*) AS row_count, count(DISTINCT published.productkey) AS products,
    min(day) AS first_day, max(day) AS last_day, sum(amount)::DECIMAL(28, 8) AS amount_usd,
    if(table_name LIKE '%receipt_date', NULL, count(DISTINCT p.hir4)) AS subclasses
FROM (
    SELECT 'first_receipt_date' AS table_name, company, productkey, frd AS day, NULL AS amount FROM first_receipt_date
    UNION ALL SELECT 'last_receipt_date', company, productkey, lrd, NULL FROM last_receipt_date
    UNION ALL SELECT 'sop_base', company, productkey, lrd, price_usd FROM sop_base
    UNION ALL SELECT 'sales_stock_union', company, productkey, trans_day, sales_usd FROM sales_stock_union
    UNION ALL SELECT 'repurchase_after_return', company, productkey, return_day, returned_usd
    FROM repurchase_after_return
) published
LEFT JOIN dimproduct p ON p.productkey = published.productkey AND upper(p.companyid) = company
GROUP BY table_name, company
