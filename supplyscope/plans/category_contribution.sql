-- uses: vendor_chain
SELECT Classification, VendorCount, BrandCount,
    CAST(round(CAST(Revenue AS DECIMAL(38,10)), 2) AS DOUBLE) AS revenue,
    CAST(round(CAST(PurchaseCost AS DECIMAL(38,10)), 2) AS DOUBLE) AS purchase_cost,
    CAST(round(CAST(AdjustedProfit AS DECIMAL(38,10)), 2) AS DOUBLE) AS adjusted_profit,
    CAST(round(CAST(GrossMarginPct AS DECIMAL(38,10)), 2) AS DOUBLE) AS gross_margin_pct
FROM category_summary
ORDER BY AdjustedProfit DESC, revenue DESC, Classification ASC
