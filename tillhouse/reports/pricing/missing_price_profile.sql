SELECT
    salestype, year(transdate)::INTEGER AS cal_year, month(transdate)::INTEGER AS cal_month,
    count(*) AS missing_rows,
    count(*) FILTER (ltbasesalesprice IS NULL) AS null_rows,
    count(*) FILTER (ltbasesalesprice = 0) AS zero_rows
FROM factsales
WHERE coalesce(ltbasesalesprice, 0) = 0
GROUP BY ALL
