-- One store per company and warehouse id.
SELECT *, upper(companyid) AS company
FROM dimstore
QUALIFY row_number() OVER (PARTITION BY upper(companyid), warehouseid ORDER BY locationkey DESC) = 1
