-- uses: vendor_chain
SELECT
    CAST(count(DISTINCT VendorNumber) AS BIGINT) AS vendor_count,
    CAST(round_even(CAST(COALESCE(sum(Revenue), 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_revenue,
    CAST(round_even(CAST(COALESCE(sum(PurchaseCost), 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_cost,
    CAST(round_even(CAST(COALESCE(CAST(sum(CAST(AdjustedProfit AS DECIMAL(30,10))) AS DOUBLE), 0.0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_adjusted_profit,
    CAST(round_even(CAST(CASE WHEN COALESCE(sum(Revenue), 0) <> 0
        THEN CAST(sum(CAST(AdjustedProfit AS DECIMAL(30,10))) AS DOUBLE) / CAST(sum(Revenue) AS DOUBLE) * 100 ELSE 0.0 END AS DECIMAL(38,10)), 2) AS DOUBLE) AS adjusted_margin_pct,
    CAST(round_even(CAST(COALESCE(CAST(sum(CAST(InventoryAtRisk AS DECIMAL(30,10))) AS DOUBLE), 0.0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS inventory_at_risk
FROM vendor_rollup
