-- uses: sales_lines
SELECT
    trans_day, warehouseid, left(warehouseid, 1) AS company_digit,
    trunc(coalesce(sum(forecastsales_usd), 0))::BIGINT AS forecast_usd,
    coalesce(sum(netsales * rate), 0)::DECIMAL(28, 8) AS actual_usd,
    (forecast_usd - actual_usd)::DECIMAL(28, 8) AS variance_usd
FROM (
    SELECT forecastdate AS trans_day, warehouseid, forecastsales_usd FROM factforecast WHERE modelrun = 'backtest'
    UNION ALL BY NAME
    SELECT trans_day, warehouseid, netsales, rate FROM sales_lines WHERE sales_level = 'L-1'
)
WHERE trans_day BETWEEN DATE '2026-09-01' AND DATE '2026-10-31'
GROUP BY trans_day, warehouseid
