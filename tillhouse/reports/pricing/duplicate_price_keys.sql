SELECT
    upper(dataareaid) AS company, itemid, count(*) AS row_count, count(DISTINCT price) AS distinct_prices,
    min(price) AS min_price, max(price) AS max_price
FROM itemprice
WHERE moduletype = 2
GROUP BY ALL
HAVING count(*) > 1
