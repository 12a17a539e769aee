-- uses: vendor_chain
SELECT VendorNumber, Brand, Classification, VendorName, Description, SalesQuantity, Revenue, ExciseTax
FROM ss
