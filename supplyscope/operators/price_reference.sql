-- uses: vendor_chain
SELECT VendorNumber, Brand, Classification, VendorName, Description,
    ReferenceRetailPrice, ReferencePurchasePrice, VolumeML
FROM pr
