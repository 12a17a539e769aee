-- uses: vendor_chain
SELECT VendorNumber, PurchaseQuantity, SalesQuantity, UnsoldQuantity, InventoryAtRisk, SalesToPurchaseRatio
FROM vendor_summary
ORDER BY InventoryAtRisk DESC, UnsoldQuantity DESC, VendorNumber ASC NULLS LAST
LIMIT 15
