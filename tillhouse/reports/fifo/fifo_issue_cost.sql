-- uses: company_movements
WITH spans AS (
    SELECT
        *,
        sum(abs(netqty)) OVER (PARTITION BY company, productkey, sign(netqty) ORDER BY transdate, recid) AS high,
        high - abs(netqty) AS low
    FROM company_movements
),
draws AS (
    SELECT i.*, r.unit_cost AS drawn_at, if(r.recid IS NULL, 0, least(i.high, r.high) - greatest(i.low, r.low)) AS drawn
    FROM (SELECT * FROM spans WHERE netqty < 0) i
    LEFT JOIN (SELECT * FROM spans WHERE netqty > 0) r
        ON r.company = i.company AND r.productkey = i.productkey AND r.low < i.high AND i.low < r.high
)
SELECT
    recid, company, productkey, (-netqty)::DECIMAL(28, 4) AS qty_issued,
    sum(drawn)::DECIMAL(28, 4) AS qty_covered, coalesce(sum(drawn * drawn_at), 0) AS fifo_cost
FROM draws
GROUP BY ALL
