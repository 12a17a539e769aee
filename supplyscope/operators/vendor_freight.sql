-- uses: vendor_chain
SELECT VendorNumber, VendorName, FreightCost, InvoiceValue, InvoiceCount
FROM vf
