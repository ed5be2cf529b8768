-- uses: stock_lines, fiscal_periods
SELECT
    *, (qty_feed - qty_ledger)::DECIMAL(28, 4) AS qty_var, (value_feed - value_ledger)::DECIMAL(28, 4) AS value_var
FROM (
    SELECT
        delivered.*,
        coalesce(sum(netqty), 0)::DECIMAL(28, 4) AS qty_ledger,
        coalesce(sum(netcost), 0)::DECIMAL(28, 4) AS value_ledger
    FROM (
        SELECT
            company, last_day(month_start) AS month_end, count(*) AS feed_lines,
            coalesce(sum(total_stk_qty), 0)::DECIMAL(28, 4) AS qty_feed,
            coalesce(sum(total_stk), 0)::DECIMAL(28, 4) AS value_feed
        FROM stock_lines
        JOIN fiscal_periods USING (finyear, finmonth)
        WHERE feed = 'monthly'
        GROUP BY ALL
    ) delivered
    LEFT JOIN factinventory ON upper(companyid) = company AND transdate::DATE <= month_end
    GROUP BY ALL
)
