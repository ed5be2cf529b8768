-- The region's movements up to the reporting day, of stocked products at average cost.
-- uses: ledger_lines
SELECT * REPLACE (store_warehouseid AS warehouseid)
FROM ledger_lines
WHERE trans_day <= DATE '2026-10-31' AND company NOT IN ('KWT', 'JOR', 'EGP')
    AND producttype = '0' AND itemmodelgroup <> 'FIFO'
