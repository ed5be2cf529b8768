SELECT
    f.recid, f.transdate::DATE AS trans_day, upper(f.companyid) AS company, f.productkey,
    f.ltitemgroupid_it AS itemgroup_ledger, o.ltitemgroupid AS itemgroup_origin,
    f.apntprimaryvendorid_it AS vendor_ledger, o.purchid, sum(f.netqty)::DECIMAL(28, 4) AS transqty,
    p.vendorid AS vendor_product, p.vendorgroup AS vendorgroup_product
FROM factinventory f
LEFT JOIN factpurchaseorder o
    ON o.recid = f.inventtransorigin AND o.productkey = f.productkey AND upper(o.companyid) = upper(f.companyid)
LEFT JOIN dimproduct p ON p.productkey = f.productkey AND upper(p.companyid) = upper(f.companyid)
WHERE f.sourcemovement = 'Purchase' AND company NOT IN ('KWT', 'JOR', 'EGP')
    AND (itemgroup_ledger IS NULL OR itemgroup_ledger <> itemgroup_origin)
GROUP BY ALL
