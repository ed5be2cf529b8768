-- uses: stock_lines, first_receipt_date, last_receipt_date, usd_rates
WITH stocked AS (
    SELECT
        company, productkey,
        coalesce(sum(total_stk_qty) FILTER (finmonth = 'AUG'), 0)::DECIMAL(28, 4) AS qtyoh_2m_ago,
        coalesce(sum(total_stk_qty) FILTER (finmonth = 'SEP'), 0)::DECIMAL(28, 4) AS qtyoh_1m_ago,
        coalesce(sum(total_stk_qty) FILTER (finmonth = 'OCT'), 0)::DECIMAL(28, 4) AS qtyoh_0m_ago
    FROM stock_lines
    WHERE feed = 'monthly' AND finyear = '2026-27' AND finmonth IN ('AUG', 'SEP', 'OCT')
    GROUP BY ALL
),
sold AS (
    SELECT
        upper(companyid) AS company, productkey,
        coalesce(sum(qty) FILTER (ago = 23), 0)::DECIMAL(28, 4) AS qtysold_23m_ago,
        coalesce(sum(qty) FILTER (ago = 22), 0)::DECIMAL(28, 4) AS qtysold_22m_ago,
        coalesce(sum(qty) FILTER (ago = 21), 0)::DECIMAL(28, 4) AS qtysold_21m_ago,
        coalesce(sum(qty) FILTER (ago = 20), 0)::DECIMAL(28, 4) AS qtysold_20m_ago,
        coalesce(sum(qty) FILTER (ago = 19), 0)::DECIMAL(28, 4) AS qtysold_19m_ago,
        coalesce(sum(qty) FILTER (ago = 18), 0)::DECIMAL(28, 4) AS qtysold_18m_ago,
        coalesce(sum(qty) FILTER (ago = 17), 0)::DECIMAL(28, 4) AS qtysold_17m_ago,
        coalesce(sum(qty) FILTER (ago = 16), 0)::DECIMAL(28, 4) AS qtysold_16m_ago,
        coalesce(sum(qty) FILTER (ago = 15), 0)::DECIMAL(28, 4) AS qtysold_15m_ago,
        coalesce(sum(qty) FILTER (ago = 14), 0)::DECIMAL(28, 4) AS qtysold_14m_ago,
        coalesce(sum(qty) FILTER (ago = 13), 0)::DECIMAL(28, 4) AS qtysold_13m_ago,
        coalesce(sum(qty) FILTER (ago = 12), 0)::DECIMAL(28, 4) AS qtysold_12m_ago,
        coalesce(sum(qty) FILTER (ago = 11), 0)::DECIMAL(28, 4) AS qtysold_11m_ago,
        coalesce(sum(qty) FILTER (ago = 10), 0)::DECIMAL(28, 4) AS qtysold_10m_ago,
        coalesce(sum(qty) FILTER (ago = 9), 0)::DECIMAL(28, 4) AS qtysold_9m_ago,
        coalesce(sum(qty) FILTER (ago = 8), 0)::DECIMAL(28, 4) AS qtysold_8m_ago,
        coalesce(sum(qty) FILTER (ago = 7), 0)::DECIMAL(28, 4) AS qtysold_7m_ago,
        coalesce(sum(qty) FILTER (ago = 6), 0)::DECIMAL(28, 4) AS qtysold_6m_ago,
        coalesce(sum(qty) FILTER (ago = 5), 0)::DECIMAL(28, 4) AS qtysold_5m_ago,
        coalesce(sum(qty) FILTER (ago = 4), 0)::DECIMAL(28, 4) AS qtysold_4m_ago,
        coalesce(sum(qty) FILTER (ago = 3), 0)::DECIMAL(28, 4) AS qtysold_3m_ago,
        coalesce(sum(qty) FILTER (ago = 2), 0)::DECIMAL(28, 4) AS qtysold_2m_ago,
        coalesce(sum(qty) FILTER (ago = 1), 0)::DECIMAL(28, 4) AS qtysold_1m_ago,
        coalesce(sum(qty) FILTER (ago = 0), 0)::DECIMAL(28, 4) AS qtysold_0m_ago
    FROM (SELECT *, (2026 - year(transdate)) * 12 + 10 - month(transdate) AS ago FROM factsales)
    WHERE ago BETWEEN 0 AND 23
    GROUP BY ALL
)
SELECT
    productkey, company, p.productid, vendorgroup, upper(hir1) AS department, ltbrand AS brand, abcflag, frd, lrd,
    (productprice * rate)::DECIMAL(28, 8) AS price_usd,
    stocked.* EXCLUDE (company, productkey),
    sold.* EXCLUDE (company, productkey)
FROM (SELECT *, upper(companyid) AS company FROM dimproduct) p
LEFT JOIN first_receipt_date USING (company, productkey)
LEFT JOIN last_receipt_date USING (company, productkey)
LEFT JOIN stocked USING (company, productkey)
LEFT JOIN sold USING (company, productkey)
LEFT JOIN usd_rates USING (company)
WHERE pgdescription <> 'DELISTED' AND company NOT IN ('KWT', 'JOR', 'EGP')
