-- uses: vendor_chain
SELECT VendorNumber, Brand, Classification, PurchaseQuantity, SalesQuantity, PurchaseCost, Revenue,
    ExciseTax, GrossProfit, GrossMarginPct, AvgUnitCost, AvgUnitRevenue, StockTurnover, SalesToPurchaseRatio
FROM bprof
