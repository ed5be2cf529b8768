SELECT
    recid, transactionid, transdate::DATE AS trans_day, salestype, locationkey, productkey, qty, netsales,
    ltsellingprice, ltbasesalesprice
FROM factsales
WHERE upper(companyid) = 'QAT' AND strftime(transdate, '%Y-%m') = '2026-08' AND coalesce(ltbasesalesprice, 0) = 0
