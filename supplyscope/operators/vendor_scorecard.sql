-- uses: vendor_chain
SELECT VendorNumber, PerformanceScore, PerformanceRank, PerformanceTier
FROM vendor_summary
