-- uses: vendor_chain
SELECT b.VendorNumber, b.Brand, b.Classification, b.PriceDescription,
    CAST(sb.n AS BIGINT) AS StockDescriptions, CAST(sb.units AS DECIMAL(38,4)) AS EndingUnitsMissed
FROM bprice b
JOIN (SELECT Brand, count(*) AS n, sum(EndingInventoryUnits) AS units FROM st GROUP BY Brand) sb ON b.Brand = sb.Brand
WHERE b.PriceDescription IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM st WHERE st.Brand = b.Brand AND st.Description = b.PriceDescription)
