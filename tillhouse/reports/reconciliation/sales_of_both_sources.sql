-- October's lines of the sales fact and of the statement, with the same columns and signs.
-- uses: sales_lines, statement_lines, company_warehouses
SELECT
    'fact' AS tablesource, company, warehouseid, storetype, primaryvendorid AS vendorid, vendorgroup AS itemgroupid,
    itemmodelgroup, producttype, department, subdepartment, class_name, subclass, productkey, productid,
    qty, netsales * rate AS sales, cost * rate AS cost, cost * rate AS costtr
FROM sales_lines
WHERE finyear = '2026-27' AND finmonth = 'Oct' AND warehouseid <> '496'
UNION ALL
SELECT
    'statement', s.company, s.warehouse, w.storetype, s.vendid, s.itemgroupid,
    p.itemmodelgroup, p.producttype, upper(p.hir1), p.hir2, p.hir3, p.hir4, s.productkey, s.itemid,
    -s.qtysales, -s.vspsales_usd, s.ancpsales_usd, s.ancpsalestr_usd
FROM statement_lines s
LEFT JOIN dimproduct p ON p.productkey = s.productkey AND upper(p.companyid) = s.company
LEFT JOIN company_warehouses w ON w.warehouseid = s.warehouse AND w.company = s.company
WHERE s.finyear = '2026-27' AND s.finmonth = 'OCT'
