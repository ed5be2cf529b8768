-- uses: stock_lines, ledger_lines, statement_lines
SELECT
    company, itemgroupid,
    coalesce(sum(total_stk_qty), 0)::DECIMAL(28, 4) AS qty_ageing,
    coalesce(sum(total_stk), 0)::DECIMAL(28, 4) AS value_ageing,
    coalesce(sum(netqty), 0)::DECIMAL(28, 4) AS qty_ledger,
    coalesce(sum(netcost), 0)::DECIMAL(28, 4) AS value_ledger,
    coalesce(sum(qtystkend), 0)::DECIMAL(28, 4) AS qty_statement,
    coalesce(sum(ancpstkend), 0)::DECIMAL(28, 4) AS value_statement,
    (value_ageing - value_ledger)::DECIMAL(28, 4) AS var_ledger,
    (value_ageing - value_statement)::DECIMAL(28, 4) AS var_statement
FROM (
    SELECT company, itemgroupname AS itemgroupid, total_stk_qty, total_stk
    FROM stock_lines WHERE feed = 'ageing' AND isdeleted = 0
    UNION ALL BY NAME
    SELECT company, itemgroupid, netqty, netcost
    FROM ledger_lines WHERE trans_day <= DATE '2026-10-31'
    UNION ALL BY NAME
    SELECT company, itemgroupid, qtystkend, ancpstkend
    FROM statement_lines WHERE finyear = '2026-27' AND finmonth = 'OCT'
)
GROUP BY company, itemgroupid
