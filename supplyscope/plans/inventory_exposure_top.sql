-- uses: vendor_chain
SELECT VendorNumber, InventoryAtRisk
FROM vendor_summary
ORDER BY InventoryAtRisk DESC, PerformanceScore DESC, AdjustedProfit DESC, VendorNumber ASC NULLS LAST
LIMIT 12
