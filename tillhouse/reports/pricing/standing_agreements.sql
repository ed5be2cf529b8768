-- Open-ended agreements for the stores' price groups.
SELECT *
FROM itemprice
WHERE accountcode = '1' AND accountrelation IN ('400', '300', '600', '700', '7000')
    AND todate IN (DATE '2154-12-31', DATE '1900-01-01')
