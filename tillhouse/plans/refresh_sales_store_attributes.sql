SELECT recid, locationkey, storename, shortname AS storeshortname, storetype
FROM factsales
LEFT JOIN dimstore USING (locationkey)
