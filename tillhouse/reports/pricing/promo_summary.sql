-- uses: sales_lines
SELECT
    CASE
        WHEN (ltpromotionid IS NOT NULL OR ltofferid IS NOT NULL) AND unit_discount IS NOT NULL
            AND sign(ltbasesalesprice::DECIMAL(38, 4) * netsales * qty - (netsales + 2 * qty) * gross)
                * sign(gross) * sign(qty) > 0
        THEN 'Y'
        ELSE 'N'
    END AS ispromotion,
    sum(netsales * rate)::DECIMAL(28, 8) AS sales_usd,
    sum(cost * rate)::DECIMAL(28, 8) AS cost_usd,
    sum(ltclaimamount * rate)::DECIMAL(28, 8) AS claim_usd,
    sum(margin * rate)::DECIMAL(28, 8) AS margin_usd,
    sum(unit_discount) AS discvalue,
    sum(qty)::DECIMAL(28, 4) AS qty
FROM (
    SELECT
        *,
        netsales::DECIMAL(19, 4) + tax AS gross,
        ltbasesalesprice / nullif(1 + tax::DOUBLE / nullif(netsales, 0), 0) - netsales::DOUBLE / nullif(qty, 0)
            AS unit_discount
    FROM sales_lines
    WHERE company = 'UAE' AND finyear = '2026-27' AND finmonth = 'Sep' AND sales_level = 'L-1'
)
GROUP BY 1
