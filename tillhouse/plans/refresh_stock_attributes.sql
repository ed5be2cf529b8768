-- uses: stock_lines, warehouses
SELECT
    s.lineid, w.shortname AS storeshortname, w.storetype, p.productlifecyclestateid AS popgradeno,
    (w.storetype IS DISTINCT FROM s.storetype) OR (p.productlifecyclestateid IS DISTINCT FROM s.popgradeno) AS changed
FROM stock_lines s
LEFT JOIN warehouses w USING (warehouseid)
LEFT JOIN dimproduct p ON p.productkey = s.productkey AND upper(p.companyid) = s.company
WHERE s.feed = 'current'
