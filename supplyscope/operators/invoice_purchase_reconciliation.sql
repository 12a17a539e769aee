WITH both_sides AS (
    SELECT VendorNumber, PONumber, COALESCE(TRY_CAST(Dollars AS DECIMAL(18,4)), 0) AS line,
        CAST(0 AS DECIMAL(18,4)) AS inv, CAST(0 AS DECIMAL(18,4)) AS freight, 1 AS has_line, 0 AS has_inv
    FROM purchases WHERE PONumber IS NOT NULL AND PONumber <> ''
    UNION ALL
    SELECT VendorNumber, PONumber, CAST(0 AS DECIMAL(18,4)), COALESCE(TRY_CAST(Dollars AS DECIMAL(18,4)), 0),
        COALESCE(TRY_CAST(Freight AS DECIMAL(18,4)), 0), 0, 1
    FROM vendor_invoices WHERE PONumber IS NOT NULL AND PONumber <> ''
), per_order AS (
    SELECT VendorNumber, PONumber, sum(line) AS l, sum(inv) AS i, sum(freight) AS f, max(has_line) AS hl, max(has_inv) AS hi
    FROM both_sides GROUP BY VendorNumber, PONumber
)
SELECT VendorNumber, PONumber,
    CAST(l AS DECIMAL(38,4)) AS LineDollars,
    CAST(i AS DECIMAL(38,4)) AS InvoiceDollars,
    CAST(f AS DECIMAL(38,4)) AS Freight,
    CASE WHEN hi = 0 THEN 'no_invoice' WHEN hl = 0 THEN 'no_lines'
         WHEN abs(l - i) <= 0.01 THEN 'match' ELSE 'mismatch' END AS Status
FROM per_order
