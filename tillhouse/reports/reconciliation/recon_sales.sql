-- uses: sales_of_both_sources
SELECT
    *,
    (qty_fact - qty_statement)::DECIMAL(28, 4) AS qty_var,
    (sales_fact - sales_statement)::DECIMAL(28, 8) AS sales_var,
    (cost_fact - cost_statement)::DECIMAL(28, 8) AS cost_var,
    (costtr_fact - costtr_statement)::DECIMAL(28, 8) AS costtr_var
FROM (
    SELECT
        company, warehouseid, storetype, vendorid, itemgroupid, itemmodelgroup, producttype,
        department, subdepartment, class_name, subclass,
        coalesce(sum(qty) FILTER (tablesource = 'fact'), 0)::DECIMAL(28, 4) AS qty_fact,
        coalesce(sum(sales) FILTER (tablesource = 'fact'), 0)::DECIMAL(28, 8) AS sales_fact,
        coalesce(sum(cost) FILTER (tablesource = 'fact'), 0)::DECIMAL(28, 8) AS cost_fact,
        coalesce(sum(costtr) FILTER (tablesource = 'fact'), 0)::DECIMAL(28, 8) AS costtr_fact,
        coalesce(sum(qty) FILTER (tablesource = 'statement'), 0)::DECIMAL(28, 4) AS qty_statement,
        coalesce(sum(sales) FILTER (tablesource = 'statement'), 0)::DECIMAL(28, 8) AS sales_statement,
        coalesce(sum(cost) FILTER (tablesource = 'statement'), 0)::DECIMAL(28, 8) AS cost_statement,
        coalesce(sum(costtr) FILTER (tablesource = 'statement'), 0)::DECIMAL(28, 8) AS costtr_statement
    FROM sales_of_both_sources
    GROUP BY ALL
)
