-- Every sales row with its store, product, rate, fiscal period, margin and level.
-- uses: usd_rates
SELECT
    f.*,
    upper(f.companyid) AS company,
    f.transdate::DATE AS trans_day,
    printf('%d-%02d', year(f.transdate - INTERVAL 1 MONTH), (year(f.transdate - INTERVAL 1 MONTH) + 1) % 100)
        AS finyear,
    strftime(f.transdate, '%b') AS finmonth,
    month(f.transdate - INTERVAL 1 MONTH)::INTEGER AS fiscalmonthno,
    f.netsales::DECIMAL(20, 4) - f.cost + f.ltclaimamount AS margin,
    r.rate,
    s.warehouseid, s.storetype, s.branddesc,
    p.productid, p.inventdimid, p.productname, upper(p.hir1) AS department, p.hir2 AS subdepartment,
    p.hir3 AS class_name, p.hir4 AS subclass, p.ltbrand AS brand, p.vendorgroup, p.producttype, p.itemmodelgroup,
    CASE
        WHEN right(s.warehouseid, 2) IN ('90', '99') OR left(s.warehouseid, 3) = '491' THEN 'L-3'
        WHEN p.vendorgroup IN ('M', 'F', 'INTERCO') THEN 'L-3'
        WHEN department = 'SERVICES' AND subclass IN ('NAJM CARD', 'MAGAZINES') THEN 'L-1'
        WHEN department = 'SERVICES' AND subclass IS NOT NULL THEN 'L-2'
        WHEN p.vendorgroup = 'T' OR (department <> 'SERVICES' AND p.vendorgroup IN ('D', 'S')) THEN 'L-2'
        ELSE 'L-1'
    END AS sales_level
FROM factsales f
LEFT JOIN dimproduct p ON p.productkey = f.productkey AND upper(p.companyid) = upper(f.companyid)
LEFT JOIN dimstore s ON s.locationkey = f.locationkey
LEFT JOIN usd_rates r ON r.company = upper(f.companyid)
