-- Recent, confirmed order lines that are still outstanding, with their store's type.
SELECT o.*, upper(o.companyid) AS company, s.storetype
FROM factpurchaseorder o
JOIN dimstore s ON s.locationkey = o.storekey
WHERE o.purchstatus = 1 AND o.purchasetype = 3 AND o.ltreceivedstatus <> 2 AND o.approvalstatus <> 30
    AND o.podate >= DATE '2026-09-16'
