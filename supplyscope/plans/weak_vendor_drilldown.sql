-- uses: vendor_chain
SELECT b.VendorNumber, b.Brand, b.Classification, b.Revenue, b.PurchaseCost, b.AdjustedProfit, b.InventoryAtRisk, b.AvgLeadDays
FROM brand_rows b
WHERE b.VendorNumber IN (
    SELECT VendorNumber FROM vendor_summary
    ORDER BY AdjustedProfit ASC, PerformanceScore DESC, VendorNumber ASC NULLS LAST
    LIMIT 5
)
ORDER BY b.VendorNumber ASC NULLS LAST, b.AdjustedProfit ASC, b.Brand ASC NULLS LAST, b.Classification ASC
LIMIT 20
