WITH names AS (
    SELECT VendorNumber, VendorName FROM purchases
    UNION ALL SELECT VendorNo AS VendorNumber, VendorName FROM store_sales
    UNION ALL SELECT VendorNumber, VendorName FROM purchase_prices
    UNION ALL SELECT VendorNumber, VendorName FROM vendor_invoices
)
SELECT VendorNumber, NameVariants, "Rows" FROM (
    SELECT VendorNumber,
        CAST(count(DISTINCT COALESCE(NULLIF(regexp_replace(VendorName, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown')) AS BIGINT) AS NameVariants,
        CAST(count(*) AS BIGINT) AS "Rows"
    FROM names
    WHERE VendorNumber IS NOT NULL
    GROUP BY VendorNumber
) x
WHERE NameVariants > 1
