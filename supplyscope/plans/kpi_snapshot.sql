-- uses: vendor_chain
SELECT Metric, Value FROM (
    SELECT 1 AS o, 'Vendor Count' AS Metric, CAST(count(DISTINCT VendorNumber) AS DOUBLE) AS Value FROM vendor_summary
    UNION ALL SELECT 2, 'Total Revenue', CAST(sum(Revenue) AS DOUBLE) FROM vendor_summary
    UNION ALL SELECT 3, 'Total Purchase Cost', CAST(sum(PurchaseCost) AS DOUBLE) FROM vendor_summary
    UNION ALL SELECT 4, 'Adjusted Profit', CAST(sum(CAST(AdjustedProfit AS DECIMAL(30,10))) AS DOUBLE) FROM vendor_summary
    UNION ALL SELECT 5, 'Gross Margin %', CASE WHEN sum(Revenue) <> 0
        THEN CAST(sum(CAST(AdjustedProfit AS DECIMAL(30,10))) AS DOUBLE) / CAST(sum(Revenue) AS DOUBLE) * 100 END FROM vendor_summary
    UNION ALL SELECT 6, 'Inventory at Risk', CAST(sum(CAST(InventoryAtRisk AS DECIMAL(30,10))) AS DOUBLE) FROM vendor_summary
) x ORDER BY o
