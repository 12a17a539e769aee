-- uses: vendor_chain
SELECT VendorNumber,
    CAST(round(CAST(PurchaseQuantity AS DECIMAL(38,10)), 0) AS DOUBLE) AS purchased_units,
    CAST(round(CAST(SalesQuantity AS DECIMAL(38,10)), 0) AS DOUBLE) AS sold_units,
    CAST(round(CAST(UnsoldQuantity AS DECIMAL(38,10)), 0) AS DOUBLE) AS unsold_units,
    CAST(round(CAST(InventoryAtRisk AS DECIMAL(38,10)), 2) AS DOUBLE) AS inventory_at_risk,
    CAST(round(CAST(SalesToPurchaseRatio AS DECIMAL(38,10)), 2) AS DOUBLE) AS sales_to_purchase_ratio
FROM vendor_summary
ORDER BY InventoryAtRisk DESC, UnsoldQuantity DESC, VendorNumber ASC NULLS LAST
LIMIT 10
