SELECT sourcemovement, max(transdate)::DATE AS latest_day, (DATE '2026-10-31' - latest_day)::INTEGER AS days_behind
FROM factinventory
GROUP BY 1
