-- uses: vendor_chain
SELECT VendorNumber, BrandCount, CategoryCount, PurchaseQuantity, SalesQuantity, PurchaseCost, Revenue,
    AllocatedFreight, AdjustedProfit, InventoryAtRisk, EndingInventoryUnits, InvoiceCount, AvgLeadDays,
    AdjustedMarginPct, StockTurnover, SellThroughRate
FROM vendor_rollup
