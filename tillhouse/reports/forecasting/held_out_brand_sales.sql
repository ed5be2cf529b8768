-- The days, stores and brands that the brand forecast covers, with their true sales.
-- uses: sales_lines
WITH core AS (
    SELECT DISTINCT recid, trans_day AS forecastdate, warehouseid, brand, netsales * rate AS usd
    FROM sales_lines
    WHERE sales_level = 'L-1' AND warehouseid IS NOT NULL AND brand IS NOT NULL AND rate IS NOT NULL
)
SELECT forecastdate, warehouseid, brand, coalesce(sum(usd), 0)::DECIMAL(28, 8) AS actual_usd
FROM (
    SELECT DATE '2026-09-01' + unnest(range(61))::INTEGER AS forecastdate, *
    FROM (
        SELECT DISTINCT warehouseid, brand FROM core WHERE forecastdate BETWEEN DATE '2026-06-02' AND DATE '2026-08-31'
    )
)
LEFT JOIN core USING (forecastdate, warehouseid, brand)
GROUP BY ALL
