-- uses: build_fiscal_calendar
SELECT
    fiscalyearmonthkey, finyear, finmonth, fiscalmonthno, fiscalmonthposition, month_end,
    count(*) AS day_count, sum(isweekend2)::BIGINT AS weekend_days
FROM build_fiscal_calendar
GROUP BY ALL
