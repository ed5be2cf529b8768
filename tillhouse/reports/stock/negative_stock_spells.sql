-- Lists every single day below zero, then groups the days that follow each other.
-- uses: ledger_records
WITH closings AS (
    SELECT
        company, locationkey, productkey, trans_day,
        sum(sum(netqty)) OVER shelf AS closing,
        lead(trans_day, 1, DATE '2026-11-01') OVER shelf AS next_day
    FROM ledger_records
    WHERE trans_day <= DATE '2026-10-31' AND locationkey IS NOT NULL AND productkey IS NOT NULL
    GROUP BY company, locationkey, productkey, trans_day
    WINDOW shelf AS (PARTITION BY company, locationkey, productkey ORDER BY trans_day)
),
short_days AS (
    SELECT *, trans_day + unnest(range(next_day - trans_day))::INTEGER AS short_day FROM closings WHERE closing < 0
)
SELECT
    company, locationkey, productkey, min(short_day) AS first_day, max(short_day) AS last_day,
    count(*)::INTEGER AS day_count, min(closing)::DECIMAL(28, 4) AS lowest_qty,
    max(short_day) = DATE '2026-10-31' AS is_open
FROM (
    SELECT
        *,
        short_day - row_number() OVER (PARTITION BY company, locationkey, productkey ORDER BY short_day)::INTEGER AS run
    FROM short_days
)
GROUP BY company, locationkey, productkey, run
