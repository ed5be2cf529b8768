SELECT
    p.productkey, upper(p.companyid) AS company, f.transdate::DATE AS lrd,
    CASE WHEN f.sourcemovement = 'Purchase' THEN 'purchase' WHEN f.recid IS NOT NULL THEN 'adjustment' END AS lrd_basis
FROM dimproduct p
LEFT JOIN factinventory f
    ON f.productkey = p.productkey AND upper(f.companyid) = upper(p.companyid)
    AND f.netqty > 0 AND f.warehouseid NOT IN ('49101', '49102', '49103', '49106', '49107')
    AND f.sourcemovement IN ('Purchase', 'StockAdjustment', 'OtherMovement')
QUALIFY row_number() OVER (PARTITION BY p.productkey ORDER BY f.sourcemovement = 'Purchase' DESC, f.transdate DESC) = 1
