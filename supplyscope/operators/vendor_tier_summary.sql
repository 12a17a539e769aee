-- uses: vendor_chain
SELECT t.PerformanceTier,
    CAST(count(v.PerformanceTier) AS BIGINT) AS VendorCount,
    CAST(COALESCE(sum(v.Revenue), 0) AS DECIMAL(38,4)) AS Revenue,
    COALESCE(CAST(sum(CAST(v.AdjustedProfit AS DECIMAL(30,10))) AS DOUBLE), 0.0) AS AdjustedProfit,
    COALESCE(CAST(sum(CAST(v.InventoryAtRisk AS DECIMAL(30,10))) AS DOUBLE), 0.0) AS InventoryAtRisk,
    CAST(COALESCE(sum(v.EndingInventoryUnits), 0) AS DECIMAL(38,4)) AS EndingInventoryUnits,
    CAST(sum(v.ScoreNumerator) AS DOUBLE) / CAST(2 * max(v.n) * count(v.PerformanceTier) AS DOUBLE) AS AveragePerformanceScore
FROM (VALUES ('High Impact'), ('Stable'), ('Watchlist'), ('Critical')) t(PerformanceTier)
LEFT JOIN vendor_summary v ON v.PerformanceTier = t.PerformanceTier
GROUP BY t.PerformanceTier
