-- uses: owned_stock_lines, rtv_recommend_v2
SELECT
    lineid, company, productkey, lrd, recommendation,
    coalesce(
        place_label,
        if(lrd >= DATE '2026-08-02', '4-NR Newness', NULL),
        CASE recommendation
            WHEN 'Yes - no action' THEN '5.1-Recommended, No action'
            WHEN 'Yes - for Promo' THEN '5.2-Recommended, Promotion'
            WHEN 'Yes - for Rtv' THEN '5.3-Recommended, RTV'
            ELSE '6-NR Others'
        END
    ) AS rtv_label
FROM owned_stock_lines
LEFT JOIN rtv_recommend_v2 USING (company, productkey)
