-- uses: vendor_chain
SELECT VendorNumber, RiskScore, WatchlistReason, InventoryAtRisk, AdjustedProfit, PerformanceTier
FROM (
    SELECT v.*,
        CAST((CASE WHEN AdjustedProfit < 0 THEN 3 ELSE 0 END)
            + (CASE WHEN PerformanceTier = 'Critical' THEN 2 ELSE 0 END)
            + (CASE WHEN InventoryAtRisk >= t.p90 THEN 2 ELSE 0 END)
            + (CASE WHEN SellThroughRate < 0.9 THEN 1 ELSE 0 END) AS BIGINT) AS RiskScore,
        CASE WHEN AdjustedProfit < 0 THEN 'Negative adjusted profit'
             WHEN InventoryAtRisk >= t.p75 THEN 'High inventory at risk'
             WHEN PerformanceTier IN ('Critical', 'Watchlist') THEN 'Low performance tier'
             ELSE 'Monitor' END AS WatchlistReason
    FROM vendor_summary v CROSS JOIN risk_thresholds t
) x
WHERE RiskScore > 0
ORDER BY RiskScore DESC, InventoryAtRisk DESC, AdjustedProfit ASC, VendorNumber ASC NULLS LAST
LIMIT 25
