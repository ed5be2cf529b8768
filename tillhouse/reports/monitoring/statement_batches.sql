-- uses: statement_lines
SELECT DISTINCT finyear, finmonth, 9 AS fiscalmonthno, company, refrecid
FROM statement_lines
WHERE finyear = '2026-27' AND finmonth = 'OCT' AND itemgroupid IN ('I', 'N') AND department <> 'SERVICES'
