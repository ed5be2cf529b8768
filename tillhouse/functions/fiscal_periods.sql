-- Every valid period of two centuries.
SELECT
    printf('%d-%02d', y, (y + 1) % 100) AS finyear,
    m::INTEGER AS fiscalmonthno,
    (make_date(y, 1, 1) + to_months(m::INTEGER))::DATE AS month_start,
    upper(strftime(month_start, '%b')) AS finmonth,
    printf('%s%02d', replace(finyear, '-', ''), m)::INTEGER AS fiscalyearmonthkey
FROM (SELECT 1900 + n // 12 AS y, 1 + n % 12 AS m FROM range(2400) months(n))
