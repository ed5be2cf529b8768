-- uses: statement_lines
WITH october AS (SELECT * FROM statement_lines WHERE finyear = '2026-27' AND finmonth = 'OCT')
SELECT
    grain, company, itemgroupid, producttype, refrecid, warehouse, vendid, department, brand,
    sum(qtystkend)::DECIMAL(28, 4) AS qtystkend,
    sum(ancpstkend)::DECIMAL(28, 4) AS ancpstkend,
    sum(ancpstkend_usd)::DECIMAL(28, 4) AS ancpstkend_usd
FROM (
    SELECT 'producttype' AS grain, * EXCLUDE (refrecid, warehouse, vendid, department, brand) FROM october
    UNION ALL BY NAME
    SELECT 'batch' AS grain, * EXCLUDE (producttype, vendid, department, brand) FROM october
    UNION ALL BY NAME
    SELECT 'brand' AS grain, * EXCLUDE (producttype, refrecid, warehouse) FROM october
    WHERE itemgroupid IN ('I', 'N') AND department <> 'SERVICES'
)
GROUP BY ALL
