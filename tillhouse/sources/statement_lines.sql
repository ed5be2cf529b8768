-- Statement lines with their codes upper-cased.
SELECT * REPLACE (upper(finmonth) AS finmonth), upper(dataareaid) AS company, upper(deptname) AS department
FROM factscr
