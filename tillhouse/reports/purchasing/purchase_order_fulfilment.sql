-- uses: ledger_records
SELECT
    o.recid, o.purchid, upper(o.companyid) AS company, o.productkey, o.purchstatus, o.orderedqty, o.remainpurchphysical,
    coalesce(sum(l.netqty), 0)::DECIMAL(28, 4) AS qty_received,
    (o.orderedqty - qty_received - o.remainpurchphysical)::DECIMAL(28, 4) AS qty_var,
    max(l.trans_day) AS received_day,
    (received_day - o.podate)::INTEGER AS lead_days,
    coalesce(o.purchstatus = 1 AND o.orderedqty > 0 AND qty_received >= o.orderedqty, false) AS left_open
FROM factpurchaseorder o
LEFT JOIN ledger_records l
    ON l.purchasetype = 'Purchase Order' AND l.inventtransorigin = o.recid
    AND l.productkey = o.productkey AND l.company = upper(o.companyid)
WHERE o.purchasetype = 3
GROUP BY o.recid, o.purchid, o.companyid, o.productkey, o.purchstatus, o.orderedqty, o.remainpurchphysical, o.podate
