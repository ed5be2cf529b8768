-- uses: select_sales
SELECT *
FROM select_sales
WHERE company = 'UAE' AND trans_day BETWEEN DATE '2026-02-01' AND DATE '2027-01-31'
