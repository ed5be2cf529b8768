-- uses: statement_lines, fiscal_periods
WITH dated AS (SELECT * FROM statement_lines JOIN fiscal_periods USING (finyear, finmonth))
SELECT
    month_start, company, warehouse, itemid,
    coalesce(sum(opening), 0)::DECIMAL(28, 4) AS opening_value,
    coalesce(sum(closing), 0)::DECIMAL(28, 4) AS prior_closing_value,
    (opening_value - prior_closing_value)::DECIMAL(28, 4) AS difference
FROM (
    SELECT month_start, company, warehouse, itemid, ancpstkstart AS opening, NULL AS closing FROM dated
    UNION ALL
    SELECT (month_start + INTERVAL 1 MONTH)::DATE, company, warehouse, itemid, NULL, ancpstkend FROM dated
)
WHERE month_start IN (SELECT month_start FROM dated)
    AND month_start IN (SELECT (month_start + INTERVAL 1 MONTH)::DATE FROM dated)
GROUP BY month_start, company, warehouse, itemid
HAVING abs(difference) > 0.99
