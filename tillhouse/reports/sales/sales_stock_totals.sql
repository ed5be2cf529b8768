-- uses: sales_stock_union
SELECT
    finyear, company, sales_level, vendorgroup,
    sum(sales_usd)::DECIMAL(28, 8) AS sales_usd,
    sum(cost_usd)::DECIMAL(28, 8) AS cost_usd,
    sum(claim_usd)::DECIMAL(28, 8) AS claim_usd,
    sum(margin_usd)::DECIMAL(28, 8) AS margin_usd,
    sum(oh_usd)::DECIMAL(28, 4) AS oh_usd,
    sum(prov_usd)::DECIMAL(28, 4) AS prov_usd
FROM sales_stock_union
GROUP BY ALL
