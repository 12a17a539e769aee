-- uses: vendor_chain
SELECT 'vendor_brand_performance' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM brand_rows
UNION ALL SELECT 'vendor_performance_summary', CAST(count(*) AS BIGINT) FROM vendor_summary
UNION ALL SELECT 'vendor_category_performance', CAST(count(*) AS BIGINT)
    FROM (SELECT DISTINCT VendorNumber, Classification FROM brand_rows)
UNION ALL SELECT 'category_performance_summary', CAST(count(*) AS BIGINT) FROM category_summary
UNION ALL SELECT 'vendor_watchlist', CAST(least(count(*), 25) AS BIGINT) FROM (
    SELECT v.VendorNumber FROM vendor_summary v CROSS JOIN risk_thresholds t
    WHERE (CASE WHEN AdjustedProfit < 0 THEN 3 ELSE 0 END) + (CASE WHEN PerformanceTier = 'Critical' THEN 2 ELSE 0 END)
        + (CASE WHEN InventoryAtRisk >= t.p90 THEN 2 ELSE 0 END) + (CASE WHEN SellThroughRate < 0.9 THEN 1 ELSE 0 END) > 0
)
UNION ALL SELECT 'vendor_tier_summary', CAST(4 AS BIGINT)
