-- uses: forecast_backtest
SELECT
    warehouseid, date_trunc('month', trans_day)::DATE AS month_start,
    count(*) AS day_count,
    sum(forecast_usd)::BIGINT AS forecast_usd,
    sum(actual_usd)::DECIMAL(28, 8) AS actual_usd,
    sum(abs(variance_usd))::DECIMAL(28, 8) AS abs_error_usd,
    sum(abs(variance_usd))::DOUBLE / nullif(sum(abs(actual_usd)), 0) AS wape,
    (sum(forecast_usd)::BIGINT - sum(actual_usd))::DOUBLE / nullif(sum(abs(actual_usd)), 0) AS bias,
    sqrt(avg(variance_usd::DOUBLE ** 2)) AS rmse
FROM forecast_backtest
GROUP BY 1, 2
