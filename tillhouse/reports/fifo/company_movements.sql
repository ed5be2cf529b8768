-- Ledger records of known products, without transfers between stores.
-- uses: ledger_records
SELECT *, coalesce(netcost, 0)::DOUBLE / nullif(netqty, 0) AS unit_cost
FROM ledger_records
WHERE productkey IS NOT NULL AND coalesce(sourcemovement, '') NOT IN ('TransferIn', 'TransferOut')
