-- One store per warehouse id.
SELECT *
FROM dimstore
QUALIFY row_number() OVER (PARTITION BY warehouseid ORDER BY locationkey DESC) = 1
