-- uses: flagged_sales_lines
SELECT
    company, fiscalmonthno,
    coalesce(sum(netsales * rate) FILTER (finyear = '2026-27'), 0)::DECIMAL(28, 8) AS ty_usd,
    coalesce(sum(netsales * rate) FILTER (finyear = '2025-26'), 0)::DECIMAL(28, 8) AS ly_usd,
    coalesce(sum(netsales * rate) FILTER (finyear = '2026-27' AND islfl = 'LFL'), 0)::DECIMAL(28, 8) AS lfl_ty_usd,
    coalesce(sum(netsales * rate) FILTER (finyear = '2025-26' AND islfl = 'LFL'), 0)::DECIMAL(28, 8) AS lfl_ly_usd,
    (ty_usd - ly_usd)::DOUBLE / nullif(ly_usd, 0) AS growth,
    (lfl_ty_usd - lfl_ly_usd)::DOUBLE / nullif(lfl_ly_usd, 0) AS lfl_growth
FROM flagged_sales_lines
WHERE sales_level = 'L-1' AND finyear IN ('2025-26', '2026-27') AND fiscalmonthno <= 9
GROUP BY company, fiscalmonthno
