-- uses: owned_stock_lines, rtv_recommend_v1
SELECT
    company,
    coalesce(
        place_label,
        if(lrd >= DATE '2026-08-02', '4-NR Newness', NULL),
        if(recommendation = 'YES', '5-Recommended', '6-NR Others')
    ) AS rtv_label,
    count(*) AS line_count,
    sum(total_stk_usd)::DECIMAL(28, 4) AS stock_usd, sum(total_prov_usd)::DECIMAL(28, 4) AS prov_usd
FROM owned_stock_lines
LEFT JOIN rtv_recommend_v1 USING (company, productkey)
GROUP BY ALL
