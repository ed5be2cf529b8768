-- uses: sales_lines, standing_agreements
SELECT recid, base_price, price_basis
FROM (
    SELECT recid, ltbasesalesprice AS base_price, 'line' AS price_basis, 1 AS choice, NULL AS changed, NULL AS price_id
    FROM sales_lines
    WHERE ltbasesalesprice <> 0
    UNION ALL
    SELECT l.recid, p.price, 'agreement', 2, p.modifieddatetime, p.recid
    FROM sales_lines l
    JOIN standing_agreements p
        ON upper(p.dataareaid) = l.company AND p.itemid = l.productid AND p.inventdimid = l.inventdimid
    WHERE p.price > 0
    UNION ALL
    SELECT l.recid, p.price, 'list', 3, p.modifieddatetime, p.recid
    FROM sales_lines l
    JOIN itemprice p ON upper(p.dataareaid) = l.company AND p.itemid = l.productid
    WHERE p.price > 0 AND p.moduletype = 2
    UNION ALL
    SELECT recid, NULL, 'none', 4, NULL, NULL
    FROM sales_lines
)
QUALIFY row_number() OVER (PARTITION BY recid ORDER BY choice, changed DESC, price_id DESC) = 1
