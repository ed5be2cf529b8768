-- uses: sales_lines
SELECT
    *,
    first_value(sales_usd) OVER (PARTITION BY finyear ORDER BY fiscalmonthno) AS first_month_sales,
    first_value(sales_usd) OVER (PARTITION BY finyear ORDER BY fiscalmonthno DESC) AS last_month_sales
FROM (SELECT finyear, fiscalmonthno, sum(netsales * rate)::DECIMAL(28, 8) AS sales_usd FROM sales_lines GROUP BY ALL)
