-- uses: vendor_chain
SELECT VendorNumber, PerformanceRank, PerformanceScore, AdjustedProfit, AdjustedMarginPct, StockTurnover, PerformanceTier
FROM vendor_summary
ORDER BY PerformanceRank ASC, AdjustedProfit DESC, VendorNumber ASC NULLS LAST
LIMIT 15
