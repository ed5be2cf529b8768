-- Every ledger row with its store, product, rate and fiscal year.
-- uses: usd_rates
SELECT
    f.*,
    upper(f.companyid) AS company,
    f.transdate::DATE AS trans_day,
    printf('%d-%02d', year(f.transdate - INTERVAL 1 MONTH), (year(f.transdate - INTERVAL 1 MONTH) + 1) % 100)
        AS finyear,
    f.apntprimaryvendorid_it AS vendorid,
    f.ltitemgroupid_it AS itemgroupid,
    r.rate,
    s.warehouseid AS store_warehouseid, s.storetype,
    p.productid, upper(p.hir1) AS department, p.hir2 AS subdepartment, p.hir3 AS class_name, p.hir4 AS subclass,
    p.ltbrand AS brand, p.vendorname, p.vendorgroup, p.producttype, p.itemmodelgroup
FROM factinventory f
LEFT JOIN dimproduct p ON p.productkey = f.productkey AND upper(p.companyid) = upper(f.companyid)
LEFT JOIN dimstore s ON s.locationkey = f.locationkey
LEFT JOIN usd_rates r ON r.company = upper(f.companyid)
