-- uses: vendor_chain
SELECT CASE WHEN (SELECT sum(Revenue) FROM vendor_rollup) > 0
    THEN CAST((SELECT sum(Revenue) FROM (SELECT Revenue FROM vendor_rollup ORDER BY Revenue DESC LIMIT 10)) AS DOUBLE)
         / CAST((SELECT sum(Revenue) FROM vendor_rollup) AS DOUBLE) ELSE 0.0 END * 100 AS Top10RevenueSharePct
