-- Every ledger record once.
SELECT DISTINCT *, upper(companyid) AS company, transdate::DATE AS trans_day
FROM factinventory
