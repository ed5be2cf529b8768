-- uses: sales_lines, fiscal_periods
SELECT
    cal_day, dayname(cal_day) AS day_name, (dayofweek(cal_day) + 1)::INTEGER AS weekday_no,
    (isodow(cal_day) >= 5)::INTEGER AS isweekend2,
    finyear, strftime(cal_day, '%b') AS finmonth, fiscalmonthno, fiscalyearmonthkey,
    date_diff('month', DATE '2026-10-01', month_start)::INTEGER AS fiscalmonthposition,
    last_day(cal_day) AS month_end,
    ((row_number() OVER (PARTITION BY finyear ORDER BY cal_day) + 6) // 7)::INTEGER AS fiscalweek
FROM (
    SELECT *, month_start + unnest(range(day(last_day(month_start))))::INTEGER AS cal_day
    FROM fiscal_periods
    WHERE finyear BETWEEN (SELECT min(finyear) FROM sales_lines) AND (SELECT max(finyear) FROM sales_lines)
)
