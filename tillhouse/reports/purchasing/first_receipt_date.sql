-- uses: ledger_lines
SELECT company, productkey, productid, min(trans_day) AS frd
FROM ledger_lines
WHERE purchasetype = 'Purchase Order'
GROUP BY ALL
