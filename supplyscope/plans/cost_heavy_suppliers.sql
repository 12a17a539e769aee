-- uses: vendor_chain
SELECT VendorNumber,
    CAST(round(CAST(PurchaseCost AS DECIMAL(38,10)), 2) AS DOUBLE) AS purchase_cost,
    CAST(round(CAST(CostSharePct AS DECIMAL(38,10)), 2) AS DOUBLE) AS cost_share_pct,
    CAST(round(CAST(Revenue AS DECIMAL(38,10)), 2) AS DOUBLE) AS revenue,
    CAST(round(CAST(RevenueSharePct AS DECIMAL(38,10)), 2) AS DOUBLE) AS revenue_share_pct,
    CAST(round(CAST(AdjustedMarginPct AS DECIMAL(38,10)), 2) AS DOUBLE) AS adjusted_margin_pct
FROM vendor_summary
ORDER BY PurchaseCost DESC, VendorNumber ASC NULLS LAST
LIMIT 10
