-- Ledger and statement stock per position and item.
-- uses: stocked_movements, statement_lines
SELECT
    unnest(coalesce(l.item, s.item)),
    coalesce(l.qty, 0)::DECIMAL(28, 4) AS qty_ledger,
    coalesce(l.usd, 0)::DECIMAL(28, 8) AS usd_ledger,
    coalesce(s.qty, 0)::DECIMAL(28, 4) AS qty_statement,
    coalesce(s.usd, 0)::DECIMAL(28, 8) AS usd_statement,
    (qty_ledger - qty_statement)::DECIMAL(28, 4) AS qty_var,
    (usd_ledger - usd_statement)::DECIMAL(28, 8) AS usd_var
FROM (
    SELECT
        struct_pack(
            company, warehouseid, vendorid, itemgroupid,
            department, subdepartment, class_name, subclass, brand, productid
        ) AS item,
        sum(netqty) AS qty, sum(netcost * rate) AS usd
    FROM stocked_movements
    GROUP BY 1
) l
FULL JOIN (
    SELECT
        struct_pack(
            company, warehouseid := warehouse, vendorid := vendid, itemgroupid := itemgroupid,
            department := department, subdepartment := subdeptname, class_name := classname,
            subclass := subclassname, brand := brand, productid := itemid
        ) AS item,
        sum(qtystkend) AS qty, sum(ancpstkend_usd) AS usd
    FROM statement_lines
    WHERE finyear = '2026-27' AND finmonth = 'OCT' AND producttype = 1
    GROUP BY 1
) s ON l.item IS NOT DISTINCT FROM s.item
