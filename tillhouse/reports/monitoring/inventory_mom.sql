-- uses: stock_lines, fiscal_periods
SELECT
    *,
    (total_stk_usd - lag(total_stk_usd) OVER (ORDER BY fiscalmonthno))::DECIMAL(28, 4) AS stk_change,
    (total_prov_usd - lag(total_prov_usd) OVER (ORDER BY fiscalmonthno))::DECIMAL(28, 4) AS prov_change
FROM (
    SELECT
        finmonth, fiscalmonthno,
        sum(total_stk_usd)::DECIMAL(28, 4) AS total_stk_usd, sum(total_prov_usd)::DECIMAL(28, 4) AS total_prov_usd
    FROM stock_lines
    JOIN fiscal_periods USING (finyear, finmonth)
    WHERE feed = 'monthly' AND finyear = '2026-27'
        AND itemgroupname IN ('NORMAL PURCHASE', 'PURCHASE FOREIGN') AND department <> 'SERVICES'
    GROUP BY ALL
)
