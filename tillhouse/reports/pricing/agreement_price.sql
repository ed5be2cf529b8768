-- uses: standing_agreements
SELECT DISTINCT upper(dataareaid) AS company, itemid AS productid, inventdimid, price AS amount
FROM standing_agreements
