-- uses: vendor_chain
SELECT VendorNumber, CostSharePct, AdjustedMarginPct, Revenue, PerformanceTier,
    (SELECT quantile_cont(CostSharePct, 0.5) FROM vendor_summary) AS MedianCostSharePct,
    (SELECT quantile_cont(AdjustedMarginPct, 0.5) FROM vendor_summary) AS MedianAdjustedMarginPct
FROM vendor_summary
