-- uses: flagged_sales_lines
SELECT
    branddesc, trans_day, company, warehouseid, sales_level, islfl, finyear, finmonth,
    day(trans_day)::INTEGER AS dayno,
    sum(netsales * rate)::DECIMAL(28, 8) AS sales_usd,
    sum(cost * rate)::DECIMAL(28, 8) AS cost_usd,
    sum(ltclaimamount * rate)::DECIMAL(28, 8) AS claim_usd,
    sum(margin * rate)::DECIMAL(28, 8) AS margin_usd
FROM flagged_sales_lines
WHERE year(trans_day) IN (2025, 2026) AND month(trans_day) BETWEEN 2 AND 8
GROUP BY ALL
