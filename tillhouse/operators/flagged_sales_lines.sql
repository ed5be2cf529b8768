-- Every sales row with its like-for-like flag for fiscal year 2026-27.
-- uses: sales_lines
SELECT
    l.*,
    CASE
        WHEN l.finyear NOT IN ('2025-26', '2026-27') THEN ''
        WHEN EXISTS (
            SELECT 1
            FROM dimlfl e
            WHERE trim(e.storecode, ' ') = l.warehouseid AND (
                lower(e.eventtype) = 'tempstore'
                OR CASE lower(e.eventtype || '/' || e.typeperiod)
                    WHEN 'new/ty' THEN true
                    WHEN 'closure/ly' THEN true
                    WHEN 'new/ly' THEN l.trans_day <= e.startdate
                        OR l.trans_day BETWEEN DATE '2026-02-01' AND e.startdate + INTERVAL 1 YEAR
                    WHEN 'reno/ty' THEN l.trans_day BETWEEN e.startdate AND e.enddate
                        OR l.trans_day BETWEEN e.startdate - INTERVAL 1 YEAR AND e.enddate - INTERVAL 1 YEAR
                    WHEN 'reno/ly' THEN l.trans_day BETWEEN e.startdate AND e.enddate
                        OR l.trans_day BETWEEN e.startdate + INTERVAL 1 YEAR AND e.enddate + INTERVAL 1 YEAR
                    WHEN 'closure/ty' THEN l.trans_day >= e.startdate
                        OR l.trans_day BETWEEN e.startdate - INTERVAL 1 YEAR AND DATE '2026-01-31'
                END
            )
        ) THEN 'Non LFL'
        ELSE 'LFL'
    END AS islfl
FROM sales_lines l
