-- The products that the demand forecast covers, with October's true demand and the mean of the 24 months before.
SELECT
    p.productkey, upper(p.companyid) AS company,
    coalesce(sum(qty) FILTER (strftime(transdate, '%Y-%m') = '2026-10'), 0)::DECIMAL(28, 4) AS actual_qty,
    coalesce(sum(qty) FILTER (strftime(transdate, '%Y-%m') BETWEEN '2024-10' AND '2026-09'), 0)::DOUBLE / 24
        AS baseline_qty
FROM dimproduct p
LEFT JOIN factsales f ON f.productkey = p.productkey AND upper(f.companyid) = upper(p.companyid)
WHERE p.pgdescription <> 'DELISTED' AND company NOT IN ('KWT', 'JOR', 'EGP')
GROUP BY ALL
