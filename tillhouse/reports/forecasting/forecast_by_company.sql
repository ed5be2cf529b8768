-- uses: warehouses
SELECT
    forecastdate, upper(companyid) AS company,
    sum(forecastsales_usd)::DECIMAL(28, 4) AS forecastsales_usd,
    sum(forecastmargin_usd)::DECIMAL(28, 4) AS forecastmargin_usd
FROM factforecast
LEFT JOIN warehouses USING (warehouseid)
WHERE modelrun = 'live'
GROUP BY ALL
