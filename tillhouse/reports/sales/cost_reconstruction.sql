-- uses: sales_lines
SELECT
    date_trunc('month', trans_day)::DATE AS month_start, company, warehouseid, storetype,
    department, vendorgroup, producttype, itemmodelgroup, cost IS NULL AS cost_missing,
    sum(qty)::DECIMAL(28, 4) AS qty_sold,
    sum(netsales * rate)::DECIMAL(28, 8) AS sales_usd,
    sum(cost * rate)::DECIMAL(28, 8) AS cost_usd,
    sum(cost_it * rate)::DECIMAL(28, 8) AS cost_it_usd,
    sum(
        rate * CASE
            WHEN cost_it <> 0 THEN cost_it
            WHEN vendorgroup IN ('I', 'N') THEN cost
            WHEN vendorgroup IN ('C', 'H') THEN -cost
            ELSE cost_it
        END
    )::DECIMAL(28, 8) AS cost_rebuilt_usd,
    sum(ltamountclaimed * rate)::DECIMAL(28, 8) AS claimed_usd,
    sum(ltclaimamount * rate)::DECIMAL(28, 8) AS claim_usd
FROM sales_lines
WHERE trans_day BETWEEN DATE '2026-02-01' AND DATE '2026-08-31'
GROUP BY ALL
