-- uses: expected_orders
SELECT
    company, productkey,
    sum(purchqty)::DECIMAL(28, 4) AS purchqty,
    sum(orderedqty)::DECIMAL(28, 4) AS orderedqty,
    sum(lineamount)::DECIMAL(28, 4) AS lineamount,
    coalesce(sum(remainpurchphysical), 0)::DECIMAL(28, 4) AS open_po_qty
FROM expected_orders
WHERE storetype NOT IN ('InterCompany', 'Demo', 'Defective', 'Ticketing', 'RTV')
GROUP BY ALL
