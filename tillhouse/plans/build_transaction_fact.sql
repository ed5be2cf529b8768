-- uses: flagged_sales_lines
SELECT
    recid, trans_day, finyear, finmonth, company, if(company = 'KAT', 'OMN', company) AS country,
    warehouseid, storetype, department,
    if(department IN ('MUSIC', 'ELECTRONICS', 'GAMING'), 'TECH', 'LIFESTYLE') AS dept2,
    productid, trim(productname, ' ') AS description,
    qty::DECIMAL(38, 6) AS qty,
    netsales::DECIMAL(38, 6) AS netsales,
    margin::DECIMAL(38, 6) AS margin,
    (netsales * rate)::DECIMAL(38, 6) AS sales_usd,
    (cost * rate)::DECIMAL(38, 6) AS cost_usd,
    (tax * rate)::DECIMAL(38, 6) AS vat_usd,
    (discount * rate)::DECIMAL(38, 6) AS discount_usd,
    (ltclaimamount * rate)::DECIMAL(38, 6) AS claim_usd,
    (margin * rate)::DECIMAL(38, 6) AS margin_usd,
    if(trans_day >= DATE '2025-10-31', 'Y', '') AS isltm,
    sales_level, islfl
FROM flagged_sales_lines
