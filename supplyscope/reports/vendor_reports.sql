-- Vendor performance and cost reports over the published tables.
-- Money and ratios are rounded to cents; ties are settled by the vendor number.

-- 1. Portfolio totals
SELECT round(sum(Revenue), 2) AS total_revenue,
       round(sum(PurchaseCost), 2) AS total_procurement_cost,
       round(sum(CAST(AdjustedProfit AS DECIMAL(30, 10))), 2) AS total_adjusted_profit,
       round(CAST(sum(CAST(AdjustedProfit AS DECIMAL(30, 10))) AS DOUBLE) * 100 / nullif(CAST(sum(Revenue) AS DOUBLE), 0), 2) AS adjusted_margin_pct,
       count(DISTINCT VendorNumber) AS vendor_count
FROM vendor_performance_summary;

-- 2. Scorecard of every vendor
SELECT VendorNumber,
       round(Revenue, 2) AS revenue,
       round(PurchaseCost, 2) AS purchase_cost,
       round(AllocatedFreight, 2) AS allocated_freight,
       round(AdjustedProfit, 2) AS adjusted_profit,
       round(AdjustedMarginPct, 2) AS adjusted_margin_pct,
       round(InventoryAtRisk, 2) AS inventory_at_risk,
       round(StockTurnover, 2) AS stock_turnover,
       round(AvgLeadDays, 2) AS avg_lead_days,
       PerformanceRank,
       PerformanceTier
FROM vendor_performance_summary
ORDER BY vendor_performance_summary.AdjustedProfit DESC NULLS LAST, revenue DESC, VendorNumber ASC NULLS LAST;

-- 3. Best-ranked vendors
SELECT VendorNumber,
       round(Revenue, 2) AS revenue,
       round(PurchaseCost, 2) AS purchase_cost,
       round(AdjustedProfit, 2) AS adjusted_profit,
       round(AdjustedMarginPct, 2) AS adjusted_margin_pct,
       round(PerformanceScore, 2) AS performance_score,
       PerformanceRank,
       PerformanceTier
FROM (SELECT * FROM vendor_performance_summary
      ORDER BY PerformanceRank, AdjustedProfit DESC NULLS LAST, VendorNumber ASC NULLS LAST LIMIT 10);

-- 4. Selling vendors that lose the most after freight
SELECT VendorNumber,
       round(Revenue, 2) AS revenue,
       round(PurchaseCost, 2) AS purchase_cost,
       round(AdjustedProfit, 2) AS adjusted_profit,
       round(AdjustedMarginPct, 2) AS adjusted_margin_pct,
       round(InventoryAtRisk, 2) AS inventory_at_risk,
       round(AvgLeadDays, 2) AS avg_lead_days
FROM (SELECT * FROM vendor_performance_summary WHERE Revenue > 0
      ORDER BY AdjustedProfit, InventoryAtRisk DESC NULLS LAST, VendorNumber ASC NULLS LAST LIMIT 10);

-- 5. Vendors with the largest purchase cost
SELECT VendorNumber,
       round(PurchaseCost, 2) AS purchase_cost,
       round(CostSharePct, 2) AS cost_share_pct,
       round(Revenue, 2) AS revenue,
       round(RevenueSharePct, 2) AS revenue_share_pct,
       round(AdjustedMarginPct, 2) AS adjusted_margin_pct
FROM (SELECT * FROM vendor_performance_summary ORDER BY PurchaseCost DESC NULLS LAST, VendorNumber ASC NULLS LAST LIMIT 10);

-- 6. Vendors whose buying outruns their sales
SELECT VendorNumber,
       round(PurchaseQuantity) AS purchased_units,
       round(SalesQuantity) AS sold_units,
       round(UnsoldQuantity) AS unsold_units,
       round(InventoryAtRisk, 2) AS inventory_at_risk,
       round(SalesToPurchaseRatio, 2) AS sales_to_purchase_ratio
FROM (SELECT * FROM vendor_performance_summary
      ORDER BY InventoryAtRisk DESC NULLS LAST, UnsoldQuantity DESC NULLS LAST, VendorNumber ASC NULLS LAST LIMIT 10);

-- 7. What each product class contributes
SELECT Classification,
       VendorCount,
       BrandCount,
       round(Revenue, 2) AS revenue,
       round(PurchaseCost, 2) AS purchase_cost,
       round(AdjustedProfit, 2) AS adjusted_profit,
       round(GrossMarginPct, 2) AS gross_margin_pct
FROM category_performance_summary
ORDER BY category_performance_summary.AdjustedProfit DESC NULLS LAST, revenue DESC, Classification;

-- 8. Vendors ranked by profit, revenue and margin side by side
SELECT VendorNumber,
       round(Revenue, 2) AS revenue,
       round(PurchaseCost, 2) AS purchase_cost,
       round(AdjustedProfit, 2) AS adjusted_profit,
       round(AdjustedMarginPct, 2) AS adjusted_margin_pct,
       profit_rank,
       revenue_rank,
       margin_rank
FROM (SELECT *,
             dense_rank() OVER (ORDER BY AdjustedProfit DESC NULLS LAST) AS profit_rank,
             dense_rank() OVER (ORDER BY Revenue DESC NULLS LAST) AS revenue_rank,
             dense_rank() OVER (ORDER BY AdjustedMarginPct DESC NULLS LAST) AS margin_rank
      FROM vendor_performance_summary
      ORDER BY profit_rank, revenue_rank, VendorNumber ASC NULLS LAST LIMIT 15);
