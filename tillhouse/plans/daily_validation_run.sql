-- uses: date_coverage
SELECT * FROM date_coverage
