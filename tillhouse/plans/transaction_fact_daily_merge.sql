-- uses: sales_lines
SELECT
    trans_day, company, count(*) AS line_count,
    sum(qty)::DECIMAL(28, 4) AS qty, sum(netsales * rate)::DECIMAL(28, 8) AS sales_usd,
    CASE
        WHEN max(sinkcreatedon)::DATE < DATE '2026-10-30' THEN 1
        WHEN max(sinkcreatedon)::DATE = DATE '2026-10-30' THEN 2
        WHEN max(sinkcreatedon)::DATE = DATE '2026-10-31' THEN 3
        ELSE 4
    END AS last_delivery
FROM (SELECT DISTINCT * FROM sales_lines)
GROUP BY trans_day, company
