WITH sold AS (
    SELECT
        p.productkey, upper(p.companyid) AS company, p.abcflag AS stored_flag,
        coalesce(sum(f.netsales), 0)::DECIMAL(28, 4) AS ltm_sales
    FROM dimproduct p
    LEFT JOIN factsales f
        ON f.productkey = p.productkey AND upper(f.companyid) = upper(p.companyid)
        AND f.transdate::DATE BETWEEN DATE '2025-10-31' AND DATE '2026-10-31'
    GROUP BY ALL
),
ranked AS (
    SELECT
        productkey,
        sum(ltm_sales) OVER (PARTITION BY company ORDER BY ltm_sales DESC, productkey) - ltm_sales AS ahead,
        sum(ltm_sales) OVER (PARTITION BY company) AS total
    FROM sold
    WHERE ltm_sales > 0
)
SELECT
    sold.*, ahead::DOUBLE / total AS share_before,
    CASE WHEN ahead * 100 < total * 80 THEN 'A' WHEN ahead * 100 < total * 95 THEN 'B' ELSE 'C' END AS new_flag
FROM sold
LEFT JOIN ranked USING (productkey)
