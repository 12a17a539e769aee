-- uses: vendor_chain
SELECT VendorNumber, Brand, Classification, BeginningInventoryUnits, EndingInventoryUnits,
    UnsoldQuantity, InventoryAtRisk, SellThroughRate
FROM brand_rows
