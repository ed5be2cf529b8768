-- uses: sales_lines
SELECT
    company, warehouseid, trans_day,
    sum(netsales * rate)::DECIMAL(28, 8) AS sales_usd,
    sum(cost * rate)::DECIMAL(28, 8) AS cost_usd,
    sum(ltclaimamount * rate)::DECIMAL(28, 8) AS claim_usd,
    sum(margin * rate)::DECIMAL(28, 8) AS margin_usd,
    sum(margin)::DOUBLE / nullif(sum(netsales), 0) AS margin_rate
FROM sales_lines
GROUP BY ALL
