-- One USD rate per company.
SELECT upper(companyid) AS company, max(exchangeratenew)::DECIMAL(19, 4) AS rate
FROM dimexchangerate
GROUP BY 1
