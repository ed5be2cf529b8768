-- uses: usd_rates
WITH facts(table_name, company, productkey, locationkey, warehouseid) AS (
    SELECT 'factsales', upper(companyid), productkey, locationkey, NULL FROM factsales
    UNION ALL SELECT 'factinventory', upper(companyid), productkey, locationkey, NULL FROM factinventory
    UNION ALL SELECT 'factpurchaseorder', upper(companyid), productkey, storekey, NULL FROM factpurchaseorder
    UNION ALL SELECT 'factscr', upper(dataareaid), productkey, NULL, warehouse FROM factscr
    UNION ALL SELECT 'factstock', upper(company), productkey, NULL, warehouseid FROM factstock
),
attempts(table_name, lookup_name, lookup_key, is_found) AS (
    SELECT table_name, 'product', productkey::VARCHAR, EXISTS (
        SELECT 1 FROM dimproduct p WHERE p.productkey = f.productkey AND upper(p.companyid) = f.company
    ) FROM facts f
    UNION ALL
    SELECT table_name, 'store', coalesce(locationkey::VARCHAR, warehouseid), EXISTS (
        SELECT 1 FROM dimstore s WHERE s.locationkey = f.locationkey OR s.warehouseid = f.warehouseid
    ) FROM facts f
    UNION ALL
    SELECT table_name, 'rate', company, EXISTS (
        SELECT 1 FROM usd_rates r WHERE r.company = f.company AND r.rate IS NOT NULL
    ) FROM facts f
)
SELECT
    table_name, lookup_name,
    count(is_found) AS row_count,
    count(is_found) FILTER (lookup_key IS NULL) AS null_key_rows,
    count(lookup_key) FILTER (NOT is_found) AS unmatched_rows,
    count(DISTINCT lookup_key) FILTER (NOT is_found) AS unmatched_keys
FROM (
    SELECT table_name, unnest(['product', 'store', 'rate']) AS lookup_name
    FROM unnest(['factsales', 'factinventory', 'factpurchaseorder', 'factscr', 'factstock']) audited(table_name)
)
LEFT JOIN attempts USING (table_name, lookup_name)
GROUP BY ALL
