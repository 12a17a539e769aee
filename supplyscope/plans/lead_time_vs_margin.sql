-- uses: vendor_chain
SELECT VendorNumber, AvgLeadDays, AdjustedMarginPct, Revenue, PerformanceTier
FROM vendor_summary
