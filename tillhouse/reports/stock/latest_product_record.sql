SELECT
    upper(companyid) AS company, productid, productkey, creationdate, productname, vendorgroup,
    count(*) OVER (PARTITION BY company, productid) AS record_count
FROM dimproduct
QUALIFY row_number() OVER (PARTITION BY company, productid ORDER BY creationdate DESC NULLS LAST, productkey DESC) = 1
