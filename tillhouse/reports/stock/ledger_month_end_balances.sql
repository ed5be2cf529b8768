SELECT
    month_end, upper(companyid) AS company, locationkey, productkey,
    sum(netqty)::DECIMAL(28, 4) AS qty,
    coalesce(sum(netcost), 0)::DECIMAL(28, 4) AS stock_value
FROM factinventory
JOIN (SELECT last_day(DATE '2024-11-01' + to_months(n::INTEGER)) AS month_end FROM range(24) months(n))
    ON transdate::DATE <= month_end
GROUP BY ALL
HAVING qty <> 0 OR stock_value <> 0
