-- uses: vendor_chain
SELECT VendorNumber, Revenue, PurchaseCost, RevenueSharePct, CostSharePct
FROM vendor_summary
