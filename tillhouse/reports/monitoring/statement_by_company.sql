-- uses: statement_lines, fiscal_periods
SELECT
    finmonth, fiscalmonthno,
    coalesce(sum(ancpstkend_usd) FILTER (company = 'UAE'), 0)::DECIMAL(28, 4) AS uae,
    coalesce(sum(ancpstkend_usd) FILTER (company = 'QAT'), 0)::DECIMAL(28, 4) AS qat,
    coalesce(sum(ancpstkend_usd) FILTER (company = 'BAH'), 0)::DECIMAL(28, 4) AS bah,
    coalesce(sum(ancpstkend_usd) FILTER (company = 'OMN'), 0)::DECIMAL(28, 4) AS omn,
    coalesce(sum(ancpstkend_usd) FILTER (company = 'KAT'), 0)::DECIMAL(28, 4) AS kat,
    coalesce(sum(ancpstkend_usd), 0)::DECIMAL(28, 4) AS total_region,
    count(*) AS row_count
FROM statement_lines
LEFT JOIN fiscal_periods USING (finyear, finmonth)
WHERE finyear = '2026-27' AND itemgroupid IN ('I', 'N') AND department <> 'SERVICES'
GROUP BY ALL
