-- uses: categorised_products
SELECT DISTINCT * EXCLUDE (productkey)
FROM categorised_products
