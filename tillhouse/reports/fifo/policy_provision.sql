-- uses: stock_lines, categorised_products, usd_rates
SELECT
    company, category, stockbracket,
    sum(total_stk_qty)::DECIMAL(28, 4) AS qtyoh,
    sum(total_stk)::DECIMAL(28, 4) AS stock_value,
    coalesce(sum(total_prov), 0)::DECIMAL(28, 4) AS booked_provision,
    provisionshare AS provision_rate,
    coalesce(provisionshare * sum(greatest(total_stk, 0)), booked_provision)::DECIMAL(28, 4) AS provision,
    (provision - booked_provision)::DECIMAL(28, 4) AS adjustment,
    (stock_value * rate)::DECIMAL(28, 8) AS stock_usd,
    (provision * rate)::DECIMAL(28, 8) AS provision_usd,
    (adjustment * rate)::DECIMAL(28, 8) AS adjustment_usd
FROM stock_lines
LEFT JOIN (
    SELECT
        company, productkey,
        CASE
            WHEN department NOT IN ('ELECTRONICS', 'GAMING') THEN category
            WHEN subclass IN (SELECT subclass FROM dimhardware) THEN '3 - TECH (HARDWARE Categories)'
            ELSE '4 - TECH (Other Categories)'
        END AS category
    FROM categorised_products
) USING (company, productkey)
LEFT JOIN usd_rates USING (company)
LEFT JOIN (
    SELECT category, stockbracket, provisionshare
    FROM dimprovision
    QUALIFY recid = max(recid) OVER (PARTITION BY category, stockbracket)
) USING (category, stockbracket)
WHERE feed = 'ageing' AND isdeleted = 0
GROUP BY company, category, stockbracket, provisionshare, rate
