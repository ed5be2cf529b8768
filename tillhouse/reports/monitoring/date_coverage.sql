SELECT
    *, (DATE '2026-10-31' - max_day)::INTEGER AS days_behind, coalesce(days_behind <= 0, false) AS is_current
FROM (
    SELECT 'factsales', count(*), min(transdate::DATE), max(transdate::DATE) FROM factsales
    UNION ALL
    SELECT 'factinventory', count(*), min(transdate::DATE), max(transdate::DATE) FROM factinventory
    UNION ALL
    SELECT 'factpurchaseorder', count(*), min(podate), max(podate) FROM factpurchaseorder
    UNION ALL
    SELECT 'factforecast', count(*), min(forecastdate), max(forecastdate) FROM factforecast
) facts(table_name, row_count, min_day, max_day)
