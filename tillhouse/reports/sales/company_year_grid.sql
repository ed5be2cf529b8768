-- uses: sales_lines
SELECT company, finyear, count(recid) AS line_count, coalesce(sum(netsales), 0)::DECIMAL(28, 4) AS netsales
FROM (
    SELECT company, unnest(coalesce((SELECT list(DISTINCT finyear) FROM sales_lines), [NULL])) AS finyear
    FROM (SELECT DISTINCT upper(companyid) AS company FROM dimstore)
)
LEFT JOIN sales_lines USING (company, finyear)
GROUP BY ALL
