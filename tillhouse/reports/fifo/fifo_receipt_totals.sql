-- uses: fifo_receipt_lines
SELECT company, itemgroupid, sum(qtytotal)::DECIMAL(28, 4) AS qtytotal, sum(valuetotal)::DECIMAL(28, 4) AS valuetotal
FROM fifo_receipt_lines
GROUP BY ALL
