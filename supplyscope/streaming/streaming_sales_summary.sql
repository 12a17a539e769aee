-- uses: vendor_chain
SELECT VendorNumber, Brand, Classification, SalesQuantity, Revenue, ExciseTax
FROM ss
