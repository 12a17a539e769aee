-- uses: vendor_chain
SELECT VendorNumber, CAST(SalesDate AS DATE) AS SaleDay,
    CAST(sum(SalesDollars) AS DECIMAL(38,4)) AS Revenue,
    CAST(sum(SalesQuantity) AS DECIMAL(38,4)) AS Units,
    CAST(count(*) AS BIGINT) AS Lines
FROM s_lines
WHERE SalesDate IS NOT NULL
GROUP BY VendorNumber, CAST(SalesDate AS DATE)
