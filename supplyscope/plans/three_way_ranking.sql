-- uses: vendor_chain
SELECT VendorNumber,
    CAST(round(CAST(Revenue AS DECIMAL(38,10)), 2) AS DOUBLE) AS revenue,
    CAST(round(CAST(PurchaseCost AS DECIMAL(38,10)), 2) AS DOUBLE) AS purchase_cost,
    CAST(round(CAST(AdjustedProfit AS DECIMAL(38,10)), 2) AS DOUBLE) AS adjusted_profit,
    CAST(round(CAST(AdjustedMarginPct AS DECIMAL(38,10)), 2) AS DOUBLE) AS adjusted_margin_pct,
    profit_rank, revenue_rank, margin_rank
FROM (
    SELECT *,
        CAST(dense_rank() OVER (ORDER BY AdjustedProfit DESC) AS BIGINT) AS profit_rank,
        CAST(dense_rank() OVER (ORDER BY CAST(Revenue AS DOUBLE) DESC) AS BIGINT) AS revenue_rank,
        CAST(dense_rank() OVER (ORDER BY AdjustedMarginPct DESC) AS BIGINT) AS margin_rank
    FROM vendor_summary
) r
ORDER BY profit_rank, revenue_rank, VendorNumber ASC NULLS LAST
LIMIT 15
