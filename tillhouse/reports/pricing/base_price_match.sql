-- uses: sales_lines
SELECT
    l.recid, l.productid, l.ltbasesalesprice AS base_price,
    first(p.price ORDER BY p.modifieddatetime DESC, p.recid DESC) AS list_price,
    count(DISTINCT p.recid) AS list_rows,
    l.tax::DOUBLE / nullif(l.netsales, 0) AS taxrate
FROM sales_lines l
LEFT JOIN itemprice p ON p.moduletype = 2 AND upper(p.dataareaid) = l.company AND p.itemid = l.productid
WHERE l.company = 'QAT' AND l.department = 'MUSIC' AND l.vendorgroup IN ('I', 'N', 'C')
    AND l.ltbasesalesprice IS NOT NULL AND l.qty <> 0
GROUP BY ALL
