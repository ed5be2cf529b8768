-- The quotient is taken in whole numbers, since DuckDB divides decimals as doubles.
-- uses: sales_lines, base_price_repair
SELECT
    recid, original_price, price AS ltbasesalesprice, price_basis,
    try_cast(
        (sign(dividend) * sign(divisor) * ((2 * abs(dividend) + abs(divisor)) // (2 * abs(divisor))))::DECIMAL(33, 0)
            * 0.0001 AS DECIMAL(19, 4)
    ) AS origvspsales,
    try_cast(origvspsales * rate AS DECIMAL(19, 4)) AS origvspsales_usd
FROM (
    SELECT
        recid, rate, price_basis, ltbasesalesprice AS original_price, coalesce(base_price, ltbasesalesprice) AS price,
        (price * 10000)::HUGEINT * (qty * 10000)::HUGEINT * nullif(netsales * 10000, 0)::HUGEINT AS dividend,
        nullif((netsales + tax) * 10000, 0)::HUGEINT * 10000 AS divisor
    FROM sales_lines JOIN base_price_repair USING (recid)
)
