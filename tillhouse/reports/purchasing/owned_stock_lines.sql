-- Current stock of owned goods, with the label that its place alone gives it.
-- uses: stock_lines
SELECT
    s.*,
    CASE s.storetype
        WHEN 'Demo' THEN if(s.popgradeno = '3', '1-NR Demo', NULL)
        WHEN 'Defective' THEN '2-NR Defective'
        WHEN 'InterCompany' THEN '3-NR Intercompany'
    END AS place_label
FROM stock_lines s
JOIN dimproduct p ON p.productkey = s.productkey AND upper(p.companyid) = s.company
WHERE s.feed = 'current' AND p.vendorgroup IN ('I', 'N') AND upper(p.hir1) <> 'SERVICES'
