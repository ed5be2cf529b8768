-- uses: rtv_stock_labels
SELECT
    labels.company, rtv_label, count(*) AS line_count,
    sum(total_stk_usd)::DECIMAL(28, 4) AS stock_usd, sum(total_prov_usd)::DECIMAL(28, 4) AS prov_usd
FROM rtv_stock_labels labels
JOIN factstock USING (lineid)
GROUP BY ALL
