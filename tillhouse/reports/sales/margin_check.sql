-- uses: sales_lines
SELECT
    CASE grouping(sales_level, finmonth) WHEN 0 THEN 'supplier' WHEN 1 THEN 'level' ELSE 'total' END AS grain,
    sales_level, finmonth, company, subclass, vendorgroup AS itemgroupname, primaryvendorid AS supplier,
    sum(netsales * rate)::DECIMAL(28, 8) AS sales_usd,
    sum(cost * rate)::DECIMAL(28, 8) AS cost_usd,
    sum(ltclaimamount * rate)::DECIMAL(28, 8) AS claim_usd,
    sum(margin * rate)::DECIMAL(28, 8) AS margin_usd,
    count(*) FILTER (margin IS NULL) AS lines_without_margin
FROM sales_lines
WHERE finyear = '2026-27'
GROUP BY GROUPING SETS ((), (sales_level), (sales_level, finmonth, company, subclass, vendorgroup, primaryvendorid))
