-- uses: vendor_chain
SELECT VendorNumber, Brand, Classification, PurchaseCost, Revenue, FreightCost,
    AllocatedFreight, AdjustedProfit, AdjustedMarginPct
FROM badj
