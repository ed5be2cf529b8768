-- uses: company_movements
SELECT
    company, productkey,
    CASE WHEN age <= 90 THEN 1 WHEN age <= 180 THEN 2 WHEN age <= 365 THEN 3 ELSE 4 END AS stockbracket,
    sum(least(netqty, unplaced))::DECIMAL(28, 4) AS qtyoh,
    sum(least(netqty, unplaced) * unit_cost) AS costoh
FROM (
    SELECT
        *,
        DATE '2026-10-31' - trans_day AS age,
        sum(netqty) OVER (PARTITION BY company, productkey) + netqty
            - sum(greatest(netqty, 0)) OVER (PARTITION BY company, productkey ORDER BY transdate DESC, recid DESC)
            AS unplaced
    FROM company_movements
    WHERE trans_day <= DATE '2026-10-31'
)
WHERE netqty > 0 AND unplaced > 0
GROUP BY ALL
