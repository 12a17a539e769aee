-- uses: vendor_chain
SELECT VendorNumber, Brand, Classification, ReferenceRetailPrice, ReferencePurchasePrice,
    CASE WHEN ReferenceRetailPrice > 0 THEN (ReferenceRetailPrice - ReferencePurchasePrice) / ReferenceRetailPrice * 100 END AS MarkupPct
FROM pr
