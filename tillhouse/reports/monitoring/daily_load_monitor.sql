-- uses: sales_lines
SELECT
    table_name, trans_day, (dayofweek(trans_day) + 1)::INTEGER AS weekday_no, row_count,
    (sum(row_count) OVER same_table // count(*) OVER same_table)::BIGINT AS mean_row_count,
    core_usd::DECIMAL(28, 8) AS sales_usd_l1
FROM (
    SELECT 'factsales', trans_day, count(*), coalesce(sum(netsales * rate) FILTER (sales_level = 'L-1'), 0)
    FROM sales_lines GROUP BY 2
    UNION ALL
    SELECT 'factinventory', transdate::DATE, count(*), NULL FROM factinventory GROUP BY 2
) days(table_name, trans_day, row_count, core_usd)
WHERE trans_day >= DATE '2026-10-01'
WINDOW same_table AS (PARTITION BY table_name)
