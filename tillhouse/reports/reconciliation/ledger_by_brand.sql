-- uses: stocked_movements
SELECT
    company, itemmodelgroup, vendorid, itemgroupid, department, brand,
    sum(netqty)::DECIMAL(28, 4) AS netqty,
    sum(netcost)::DECIMAL(28, 4) AS netcost,
    sum(netcost * rate)::DECIMAL(28, 8) AS netcost_usd
FROM stocked_movements
GROUP BY ALL
