-- uses: stocked_movements, statement_lines, latest_product_record, usd_rates
SELECT
    * EXCLUDE (netqty, netcost, rate),
    sum(netqty)::DECIMAL(28, 4) AS netqty,
    sum(netcost)::DECIMAL(28, 4) AS netcost,
    sum(netcost * rate)::DECIMAL(28, 8) AS netcost_usd
FROM (
    SELECT
        'factinventory' AS tablesource, company, warehouseid, vendorid, itemgroupid, productid,
        department, subdepartment, class_name, subclass, brand, netqty, netcost, rate
    FROM stocked_movements
    UNION ALL
    SELECT
        'factscr_curated', s.company, s.warehouse, s.vendid, s.itemgroupid, s.itemid,
        upper(p.hir1), p.hir2, p.hir3, p.hir4, p.ltbrand, s.qtystkend, s.ancpstkend, r.rate
    FROM statement_lines s
    LEFT JOIN latest_product_record newest ON newest.company = s.company AND newest.productid = s.itemid
    LEFT JOIN dimproduct p ON p.productkey = newest.productkey
    LEFT JOIN usd_rates r ON r.company = s.company
    WHERE s.finyear = '2026-27' AND s.finmonth = 'OCT' AND s.company IS NOT NULL
)
GROUP BY ALL
