-- uses: vendor_chain
SELECT VendorNumber, FreightCost, InvoiceValue, InvoiceCount
FROM vf
