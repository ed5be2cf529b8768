SELECT DISTINCT
    table_name, days_late,
    count(*) OVER (PARTITION BY table_name, days_late) AS records,
    cume_dist() OVER (PARTITION BY table_name ORDER BY days_late) AS share_arrived
FROM (
    SELECT 'factsales', recid, (sinkcreatedon::DATE - transdate::DATE)::INTEGER FROM factsales
    UNION
    SELECT 'factinventory', recid, (sinkcreatedon::DATE - transdate::DATE)::INTEGER FROM factinventory
) arrivals(table_name, recid, days_late)
