-- uses: vendor_chain
SELECT
    CAST(round(CAST(sum(Revenue) AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_revenue,
    CAST(round(CAST(sum(PurchaseCost) AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_procurement_cost,
    CAST(round(CAST(CAST(sum(CAST(AdjustedProfit AS DECIMAL(30,10))) AS DOUBLE) AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_adjusted_profit,
    CAST(round(CAST(CASE WHEN sum(Revenue) <> 0 THEN CAST(sum(CAST(AdjustedProfit AS DECIMAL(30,10))) AS DOUBLE) * 100 / CAST(sum(Revenue) AS DOUBLE) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS adjusted_margin_pct,
    CAST(count(DISTINCT VendorNumber) AS BIGINT) AS vendor_count
FROM vendor_summary
