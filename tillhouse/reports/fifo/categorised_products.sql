-- The region's owned goods with their provisioning category.
SELECT
    productkey, upper(companyid) AS company, productid, upper(hir1) AS department, hir2 AS subdepartment,
    hir3 AS class_name, hir4 AS subclass, ltbrand AS brand, productlifecyclestateid AS popgradeid,
    CASE
        WHEN department IN ('ELECTRONICS', 'GAMING') THEN if(
            hir4 IN (SELECT hir4 FROM dimproduct WHERE ishardware = 1),
            '3 - TECH (HARDWARE Categories)',
            '4 - TECH (Other Categories)'
        )
        WHEN department NOT IN ('MUSIC', 'BOOKS') THEN '1 - LIFESTYLE Categories'
        WHEN hir2 NOT IN ('VINYL', 'CDS', 'CASSETTES', 'DVD/BLU-RAY') THEN '2 B- MUSIC (Other Music+Books)'
        WHEN hir2 IS NOT NULL AND department = 'MUSIC' THEN '2 A- MUSIC (Main Categories)'
        ELSE department
    END AS category
FROM dimproduct
WHERE vendorgroup IN ('I', 'N') AND department <> 'SERVICES' AND company NOT IN ('KWT', 'JOR', 'EGP')
