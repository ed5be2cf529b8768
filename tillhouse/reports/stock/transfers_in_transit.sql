-- uses: ledger_records
SELECT
    company, referenceid, productkey,
    coalesce(sum(-netqty) FILTER (sourcemovement = 'TransferOut'), 0)::DECIMAL(28, 4) AS qty_sent,
    coalesce(sum(netqty) FILTER (sourcemovement = 'TransferIn'), 0)::DECIMAL(28, 4) AS qty_received,
    (qty_sent - qty_received)::DECIMAL(28, 4) AS qty_open,
    min(trans_day) FILTER (sourcemovement = 'TransferOut') AS sent_day,
    (DATE '2026-10-31' - sent_day)::INTEGER AS days_open
FROM ledger_records
WHERE trans_day <= DATE '2026-10-31' AND sourcemovement IN ('TransferOut', 'TransferIn') AND referenceid IS NOT NULL
GROUP BY company, referenceid, productkey
HAVING qty_open <> 0
