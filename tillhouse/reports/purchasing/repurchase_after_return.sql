-- uses: ledger_lines
WITH this_year AS (SELECT * FROM ledger_lines WHERE trans_day BETWEEN DATE '2026-02-01' AND DATE '2026-10-31')
SELECT
    *,
    if(qty_purchased > 0 AND qty_returned < -2, 'Y', 'N') AS isrepurchase,
    if(qty_returned + qty_purchased = 0, 'Y', 'N') AS issameqty
FROM (
    SELECT
        sent.*,
        coalesce(sum(came.netqty), 0)::DECIMAL(28, 4) AS qty_purchased,
        coalesce(sum(came.netcost * came.rate), 0)::DECIMAL(28, 8) AS purchased_usd
    FROM (
        SELECT
            trans_day AS return_day, company, productkey, itemgroupid, vendorid,
            sum(netqty)::DECIMAL(28, 4) AS qty_returned, sum(netcost * rate)::DECIMAL(28, 8) AS returned_usd
        FROM this_year
        WHERE purchasetype = 'Return Order' AND itemgroupid IN ('N', 'I', 'C')
        GROUP BY ALL
    ) sent
    LEFT JOIN this_year came
        ON came.purchasetype = 'Purchase Order' AND came.company = sent.company AND came.productkey = sent.productkey
        AND came.trans_day BETWEEN sent.return_day AND sent.return_day + 15
    GROUP BY ALL
)
