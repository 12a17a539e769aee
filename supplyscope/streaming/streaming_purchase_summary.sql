-- uses: vendor_chain
SELECT VendorNumber, Brand, Classification, PurchaseQuantity, PurchaseCost, PurchaseLineCount, LeadDaySum, LeadDayCount
FROM ps
