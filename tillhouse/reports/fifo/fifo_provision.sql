-- uses: stock_lines, categorised_products, usd_rates
SELECT
    company, category, stockbracket,
    sum(total_stk_qty)::DECIMAL(28, 4) AS qtyoh,
    sum(total_stk)::DECIMAL(28, 4) AS stock_value,
    coalesce(sum(total_prov), 0)::DECIMAL(28, 4) AS booked_provision,
    if(stockbracket > 0, rates[stockbracket], NULL)::DECIMAL(5, 4) AS provision_rate,
    coalesce(provision_rate * sum(greatest(total_stk, 0)), booked_provision)::DECIMAL(28, 4) AS provision,
    (provision - booked_provision)::DECIMAL(28, 4) AS adjustment,
    (stock_value * rate)::DECIMAL(28, 8) AS stock_usd,
    (provision * rate)::DECIMAL(28, 8) AS provision_usd,
    (adjustment * rate)::DECIMAL(28, 8) AS adjustment_usd
FROM stock_lines
LEFT JOIN categorised_products USING (company, productkey)
LEFT JOIN usd_rates USING (company)
LEFT JOIN (
    VALUES
        ('1 - LIFESTYLE Categories', [0, 0.10, 0.30, 0.60]),
        ('2 A- MUSIC (Main Categories)', [0, 0.05, 0.25, 0.50]),
        ('2 B- MUSIC (Other Music+Books)', [0, 0.10, 0.35, 0.70]),
        ('3 - TECH (HARDWARE Categories)', [0, 0.25, 0.50, 1.00]),
        ('4 - TECH (Other Categories)', [0, 0.15, 0.45, 0.90])
) policies(category, rates) USING (category)
WHERE feed = 'ageing' AND isdeleted = 0
GROUP BY company, category, stockbracket, rates, rate
