SELECT
    lineid,
    coalesce(label, upper(itemgroupname)) AS itemgroupname,
    CASE
        WHEN storetype = 'InterCompany' THEN 'L-3'
        WHEN code IN ('N', 'I', 'C', 'H') THEN 'L-1'
        ELSE 'L-2'
    END AS sales_level
FROM factstock
LEFT JOIN (
    VALUES ('N', 'NORMAL PURCHASE'), ('I', 'PURCHASE FOREIGN'), ('C', 'CONSIGNMENT'), ('D', 'CONCESSION'),
        ('H', 'DROP-SHIPPING'), ('S', 'SERVICE')
) item_groups(code, label) ON upper(itemgroupname) IN (code, label)
WHERE feed = 'current'
