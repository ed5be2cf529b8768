-- uses: sales_of_both_sources
SELECT
    tablesource, company, warehouseid, storetype, vendorid, itemgroupid, itemmodelgroup, producttype,
    department, subdepartment, class_name, subclass,
    coalesce(sum(qty), 0)::DECIMAL(28, 4) AS qty,
    coalesce(sum(sales), 0)::DECIMAL(28, 8) AS sales,
    coalesce(sum(cost), 0)::DECIMAL(28, 8) AS cost,
    coalesce(sum(costtr), 0)::DECIMAL(28, 8) AS costtr
FROM sales_of_both_sources
WHERE tablesource = 'statement'
GROUP BY ALL
