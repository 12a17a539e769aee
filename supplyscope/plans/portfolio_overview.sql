-- uses: vendor_chain
SELECT * FROM (
    SELECT 'profit' AS Panel, VendorNumber, CAST(AdjustedProfit AS DOUBLE) / 1000000 AS ValueMillions
    FROM vendor_summary
    ORDER BY AdjustedProfit DESC, PerformanceScore DESC, AdjustedProfit DESC, VendorNumber ASC NULLS LAST
    LIMIT 10
)
UNION ALL
SELECT * FROM (
    SELECT 'risk' AS Panel, VendorNumber, CAST(InventoryAtRisk AS DOUBLE) / 1000000 AS ValueMillions
    FROM vendor_summary
    ORDER BY InventoryAtRisk DESC, PerformanceScore DESC, AdjustedProfit DESC, VendorNumber ASC NULLS LAST
    LIMIT 10
)
