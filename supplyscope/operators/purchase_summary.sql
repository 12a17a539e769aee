-- uses: vendor_chain
SELECT VendorNumber, Brand, Classification, VendorName, Description,
    PurchaseQuantity, PurchaseCost, PurchaseLineCount, LeadDaySum, LeadDayCount
FROM ps
