-- uses: vendor_chain
SELECT Classification, VendorCount, BrandCount, PurchaseCost, Revenue, GrossProfit, AdjustedProfit,
    InventoryAtRisk, GrossMarginPct
FROM category_summary
