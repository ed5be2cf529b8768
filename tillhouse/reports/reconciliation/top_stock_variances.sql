-- uses: recon_inventory
SELECT
    row_number() OVER (
        ORDER BY abs(usd_var) DESC, company NULLS LAST, warehouseid NULLS LAST, vendorid NULLS LAST,
            itemgroupid NULLS LAST
    )::INTEGER AS place,
    company, warehouseid, vendorid, itemgroupid, qty_var, usd_var
FROM recon_inventory
QUALIFY place <= 10
