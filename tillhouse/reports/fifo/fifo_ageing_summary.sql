-- uses: stock_lines, usd_rates
SELECT
    s.company, p.producttype, p.itemmodelgroup, p.vendorgroup, s.department, p.ishardware, s.brand,
    s.stockbracket, s.stockbracketdescription,
    sum(total_stk_qty)::DECIMAL(28, 4) AS qtyoh,
    sum(total_stk)::DECIMAL(28, 4) AS costoh,
    sum(total_prov)::DECIMAL(28, 4) AS costprovision,
    sum(total_stk * rate)::DECIMAL(28, 8) AS costoh_usd,
    sum(total_prov * rate)::DECIMAL(28, 8) AS costprovision_usd
FROM stock_lines s
LEFT JOIN dimproduct p ON p.productkey = s.productkey AND upper(p.companyid) = s.company
LEFT JOIN usd_rates USING (company)
WHERE feed = 'ageing' AND isdeleted = 0
GROUP BY ALL
