-- uses: vendor_chain
SELECT VendorNumber,
    CAST(count(*) FILTER (WHERE p = 1 AND s = 1) AS BIGINT) AS BothKeys,
    CAST(count(*) FILTER (WHERE p = 1 AND s = 0) AS BIGINT) AS PurchaseOnlyKeys,
    CAST(count(*) FILTER (WHERE p = 0 AND s = 1) AS BIGINT) AS SalesOnlyKeys,
    CAST(count(*) FILTER (WHERE pr = 0) AS BIGINT) AS UnpricedKeys
FROM (
    SELECT VendorNumber, Brand, Classification, max(p) AS p, max(s) AS s, max(pr) AS pr FROM (
        SELECT VendorNumber, Brand, Classification, 1 AS p, 0 AS s, 0 AS pr FROM ps
        UNION ALL SELECT VendorNumber, Brand, Classification, 0, 1, 0 FROM ss
        UNION ALL SELECT VendorNumber, Brand, Classification, 0, 0, 1 FROM pr
    ) flags GROUP BY VendorNumber, Brand, Classification
) k
WHERE p = 1 OR s = 1
GROUP BY VendorNumber
