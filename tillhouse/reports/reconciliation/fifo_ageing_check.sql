-- uses: stock_lines, fifo_stock_ageing
SELECT
    company, productkey, stockbracket,
    coalesce(sum(total_stk_qty), 0)::DECIMAL(28, 4) AS qty_feed,
    coalesce(sum(qtyoh), 0)::DECIMAL(28, 4) AS qty_ledger,
    (qty_feed - qty_ledger)::DECIMAL(28, 4) AS qty_var
FROM (
    SELECT * FROM stock_lines WHERE feed = 'ageing' AND isdeleted = 0
    UNION ALL BY NAME
    SELECT * FROM fifo_stock_ageing
)
GROUP BY company, productkey, stockbracket
HAVING abs(qty_var) > 0.99
