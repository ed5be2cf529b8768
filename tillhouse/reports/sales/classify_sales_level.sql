-- uses: sales_lines
SELECT DISTINCT recid, sales_level
FROM sales_lines
