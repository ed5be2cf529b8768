-- uses: statement_lines
SELECT
    itemgroupid, company, refrecid, warehouse,
    sum(ancpstkstart)::DECIMAL(28, 4) AS ancpstkstart,
    sum(ancpstkend)::DECIMAL(28, 4) AS ancpstkend
FROM statement_lines
WHERE refrecid IN (SELECT recid FROM reportheader WHERE fromdate IS NOT NULL)
GROUP BY ALL
