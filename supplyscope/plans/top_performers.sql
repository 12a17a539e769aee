-- uses: vendor_chain
SELECT VendorNumber,
    CAST(round(CAST(Revenue AS DECIMAL(38,10)), 2) AS DOUBLE) AS revenue,
    CAST(round(CAST(PurchaseCost AS DECIMAL(38,10)), 2) AS DOUBLE) AS purchase_cost,
    CAST(round(CAST(AdjustedProfit AS DECIMAL(38,10)), 2) AS DOUBLE) AS adjusted_profit,
    CAST(round(CAST(AdjustedMarginPct AS DECIMAL(38,10)), 2) AS DOUBLE) AS adjusted_margin_pct,
    CAST(round(CAST(PerformanceScore AS DECIMAL(38,10)), 2) AS DOUBLE) AS performance_score,
    PerformanceRank, PerformanceTier
FROM vendor_summary
ORDER BY PerformanceRank ASC, AdjustedProfit DESC, VendorNumber ASC NULLS LAST
LIMIT 10
