-- uses: flagged_sales_lines
SELECT DISTINCT recid, islfl
FROM flagged_sales_lines
