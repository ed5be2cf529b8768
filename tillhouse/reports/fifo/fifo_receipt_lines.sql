-- uses: stock_lines
SELECT DISTINCT
    lineid, company, itemgroupname AS itemgroupid, total_stk_qty AS qtytotal, total_stk AS valuetotal,
    if(isincremental = 1, reportexecution, NULL) AS reportexecution,
    if(isincremental = 1, lastexecutiondate, NULL) AS lastexecutiondate
FROM stock_lines s
LEFT JOIN reportheader run ON run.recid = s.headerrefrecid AND run.reportname = s.reportname
WHERE feed = 'ageing' AND isdeleted = 0
