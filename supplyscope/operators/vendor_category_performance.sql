-- uses: vendor_chain
SELECT VendorNumber, Classification,
    CAST(count(DISTINCT Brand) AS BIGINT) AS BrandCount,
    CAST(sum(PurchaseCost) AS DECIMAL(38,4)) AS PurchaseCost,
    CAST(sum(Revenue) AS DECIMAL(38,4)) AS Revenue,
    CAST(sum(Revenue) - sum(PurchaseCost) AS DECIMAL(38,4)) AS GrossProfit,
    CAST(sum(Revenue) - sum(PurchaseCost) AS DOUBLE) - CAST(sum(CAST(AllocatedFreight AS DECIMAL(30,10))) AS DOUBLE) AS AdjustedProfit,
    CAST(sum(CAST(InventoryAtRisk AS DECIMAL(30,10))) AS DOUBLE) AS InventoryAtRisk,
    CAST(sum(EndingInventoryUnits) AS DECIMAL(38,4)) AS EndingInventoryUnits,
    CAST(sum(LeadDaySum) AS BIGINT) AS AvgLeadDaysWeightedSum,
    CAST(sum(LeadDayCount) AS BIGINT) AS AvgLeadDaysWeight,
    CASE WHEN sum(Revenue) > 0 THEN CAST(sum(Revenue) - sum(PurchaseCost) AS DOUBLE) / CAST(sum(Revenue) AS DOUBLE) ELSE 0.0 END * 100 AS GrossMarginPct,
    CASE WHEN sum(Revenue) > 0 THEN (CAST(sum(Revenue) - sum(PurchaseCost) AS DOUBLE) - CAST(sum(CAST(AllocatedFreight AS DECIMAL(30,10))) AS DOUBLE)) / CAST(sum(Revenue) AS DOUBLE) ELSE 0.0 END * 100 AS AdjustedMarginPct,
    CASE WHEN sum(LeadDayCount) > 0 THEN CAST(sum(LeadDaySum) AS DOUBLE) / CAST(sum(LeadDayCount) AS DOUBLE) ELSE 0.0 END AS AvgLeadDays
FROM brand_rows
GROUP BY VendorNumber, Classification
