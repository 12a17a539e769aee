-- uses: vendor_chain
SELECT VendorNumber,
    CAST(round(CAST(Revenue AS DECIMAL(38,10)), 2) AS DOUBLE) AS revenue,
    CAST(round(CAST(PurchaseCost AS DECIMAL(38,10)), 2) AS DOUBLE) AS purchase_cost,
    CAST(round(CAST(AdjustedProfit AS DECIMAL(38,10)), 2) AS DOUBLE) AS adjusted_profit,
    CAST(round(CAST(AdjustedMarginPct AS DECIMAL(38,10)), 2) AS DOUBLE) AS adjusted_margin_pct,
    CAST(round(CAST(InventoryAtRisk AS DECIMAL(38,10)), 2) AS DOUBLE) AS inventory_at_risk,
    CAST(round(CAST(AvgLeadDays AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_lead_days
FROM vendor_summary
WHERE Revenue > 0
ORDER BY AdjustedProfit ASC, InventoryAtRisk DESC, VendorNumber ASC NULLS LAST
LIMIT 10
