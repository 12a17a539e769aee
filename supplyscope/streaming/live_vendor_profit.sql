WITH
lines AS (
    SELECT VendorNumber, 0 AS Revenue, COALESCE(TRY_CAST(Dollars AS DECIMAL(18,4)), 0) AS PurchaseCost, 0 AS FreightCost, 1 AS Trades
    FROM purchases
    UNION ALL
    SELECT VendorNo, COALESCE(TRY_CAST(SalesDollars AS DECIMAL(18,4)), 0), 0, 0, 1
    FROM store_sales
    UNION ALL
    SELECT VendorNumber, 0, 0, COALESCE(TRY_CAST(Freight AS DECIMAL(18,4)), 0), 0
    FROM vendor_invoices
),
vendors AS (
    SELECT VendorNumber, sum(Revenue) AS Revenue, sum(PurchaseCost) AS PurchaseCost, sum(FreightCost) AS FreightCost
    FROM lines
    GROUP BY VendorNumber
    HAVING sum(Trades) > 0
),
profits AS (
    SELECT *, Revenue - PurchaseCost - CASE WHEN VendorNumber IS NOT NULL AND PurchaseCost > 0 THEN FreightCost ELSE 0 END AS AdjustedProfit
    FROM vendors
)
SELECT VendorNumber, Revenue, PurchaseCost, FreightCost, AdjustedProfit,
    CASE WHEN Revenue > 0 THEN CAST(AdjustedProfit AS DOUBLE) / CAST(Revenue AS DOUBLE) * 100 ELSE 0.0 END AS AdjustedMarginPct
FROM profits
