-- uses: vendor_chain
SELECT VendorNumber, substr(VendorName, 1, 28) AS Label, PurchaseCost,
    CASE WHEN (SELECT sum(PurchaseCost) FROM vendor_summary) > 0
        THEN CAST(sum(PurchaseCost) OVER () AS DOUBLE) / CAST((SELECT sum(PurchaseCost) FROM vendor_summary) AS DOUBLE) ELSE 0.0 END * 100 AS Top10SharePct
FROM (
    SELECT * FROM vendor_summary
    ORDER BY PurchaseCost DESC, PerformanceScore DESC, AdjustedProfit DESC, VendorNumber ASC NULLS LAST
    LIMIT 10
) t
ORDER BY PurchaseCost DESC, PerformanceScore DESC, AdjustedProfit DESC, VendorNumber ASC NULLS LAST
