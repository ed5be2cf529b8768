SELECT
    recid, transdate::DATE AS trans_day, upper(companyid) AS company, productkey, qty, ltsellingprice,
    ltbasesalesprice, (ltbasesalesprice::DECIMAL(19, 4) - ltsellingprice)::DECIMAL(19, 4) AS price_gap
FROM factsales
WHERE qty > 1 AND ltsellingprice <> ltbasesalesprice
