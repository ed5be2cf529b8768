-- uses: stock_by_item
SELECT *
FROM stock_by_item
WHERE company = 'UAE' AND (abs(qty_var) > 0.99 OR abs(usd_var) > 0.99)
