-- Stock lines with their codes upper-cased.
SELECT * REPLACE (upper(company) AS company, upper(finmonth) AS finmonth, upper(department) AS department)
FROM factstock
