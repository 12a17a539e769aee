-- uses: vendor_chain
SELECT VendorNumber, FreightCost, InvoiceValue,
    CASE WHEN InvoiceValue > 0 THEN CAST(FreightCost AS DOUBLE) / CAST(InvoiceValue AS DOUBLE) * 100 END AS FreightRatePct
FROM vf
