-- uses: ledger_lines
SELECT
    company, locationkey, month_end,
    coalesce(sum(netcost) FILTER (step = 'earlier'), 0)::DECIMAL(28, 4) AS opening_value,
    coalesce(sum(netcost) FILTER (step = 'Purchase'), 0)::DECIMAL(28, 4) AS received_value,
    coalesce(sum(netcost) FILTER (step = 'return'), 0)::DECIMAL(28, 4) AS returned_value,
    coalesce(sum(netcost) FILTER (step = 'Sales'), 0)::DECIMAL(28, 4) AS sold_value,
    coalesce(sum(netcost) FILTER (step = 'TransferIn'), 0)::DECIMAL(28, 4) AS transfer_in_value,
    coalesce(sum(netcost) FILTER (step = 'TransferOut'), 0)::DECIMAL(28, 4) AS transfer_out_value,
    coalesce(sum(netcost) FILTER (step = 'StockAdjustment'), 0)::DECIMAL(28, 4) AS adjusted_value,
    coalesce(sum(netcost) FILTER (step = 'other'), 0)::DECIMAL(28, 4) AS other_value,
    coalesce(sum(netcost), 0)::DECIMAL(28, 4) AS closing_value
FROM (
    SELECT
        company, locationkey, netcost, last_day(month) AS month_end,
        CASE
            WHEN trans_day < month THEN 'earlier'
            WHEN sourcemovement = 'Purchase' AND purchasetype = 'Return Order' THEN 'return'
            WHEN sourcemovement IN ('Purchase', 'Sales', 'TransferIn', 'TransferOut', 'StockAdjustment')
                THEN sourcemovement
            ELSE 'other'
        END AS step
    FROM ledger_lines
    JOIN generate_series(DATE '2000-01-01', DATE '2026-10-01', INTERVAL 1 MONTH) months(month)
        ON trans_day <= last_day(month)
)
GROUP BY company, locationkey, month_end
