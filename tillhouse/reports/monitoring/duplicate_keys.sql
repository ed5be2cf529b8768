SELECT *, count(*) AS row_count
FROM (
    SELECT 'factsales', recid FROM factsales
    UNION ALL SELECT 'factinventory', recid FROM factinventory
    UNION ALL SELECT 'factpurchaseorder', recid FROM factpurchaseorder
    UNION ALL SELECT 'factscr', recid FROM factscr
    UNION ALL SELECT 'factstock', lineid FROM factstock
    UNION ALL SELECT 'itemprice', recid FROM itemprice
    UNION ALL SELECT 'dimproduct', productkey FROM dimproduct
    UNION ALL SELECT 'dimstore', locationkey FROM dimstore
    UNION ALL SELECT 'reportheader', recid FROM reportheader
) ids(table_name, record_id)
GROUP BY ALL
HAVING count(*) > 1
