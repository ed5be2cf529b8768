-- uses: stock_health
SELECT
    h.company, h.productkey, ohqty, stock_usd, lrd, weeks_of_cover,
    CASE
        WHEN (
            p.returnstatus = 1 AND p.productlifecyclestateid <> '3' AND lrd <= DATE '2026-08-02' AND prov_usd <> 0
            AND open_po_qty = 0 AND (ohqty >= 5 OR stock_usd >= 200) AND weeks_of_cover IS NOT NULL
        ) IS NOT TRUE THEN 'NO'
        WHEN round(weeks_of_cover, 11) <= 12 THEN 'Yes - no action'
        WHEN round(weeks_of_cover, 11) <= 25 THEN 'Yes - for Promo'
        ELSE 'Yes - for Rtv'
    END AS recommendation
FROM stock_health h
LEFT JOIN dimproduct p ON p.productkey = h.productkey AND upper(p.companyid) = h.company
