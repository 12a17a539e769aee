-- Reference SQL (DuckDB) for the vendor analytics chain, used by the tests to
-- check the Spark jobs. It runs over the six raw inputs registered as views
-- named purchases, store_sales, purchase_prices, vendor_invoices,
-- begin_inventory and end_inventory. Query files that start with
-- "-- uses: vendor_chain" are appended to these common table expressions.
WITH
p_lines AS (
    SELECT
        VendorNumber,
        Brand,
        COALESCE(NULLIF(regexp_replace(Classification, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unclassified') AS Classification,
        COALESCE(NULLIF(regexp_replace(VendorName, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown') AS VendorName,
        COALESCE(NULLIF(regexp_replace(Description, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown') AS Description,
        PONumber,
        PODate,
        COALESCE(TRY_CAST(Quantity AS DECIMAL(18,4)), 0) AS Quantity,
        COALESCE(TRY_CAST(Dollars AS DECIMAL(18,4)), 0) AS Dollars,
        (PONumber IS NOT NULL AND PONumber <> '') AS HasOrder,
        CASE WHEN regexp_full_match(PODate, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(PODate AS TIMESTAMP) END AS po_ts,
        CASE WHEN regexp_full_match(ReceivingDate, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(ReceivingDate AS TIMESTAMP) END AS recv_ts
    FROM purchases
),
p_lead AS (
    SELECT *,
        CASE WHEN recv_ts >= po_ts THEN CAST(floor((epoch(recv_ts) - epoch(po_ts)) / 86400) AS BIGINT) END AS LeadDays
    FROM p_lines
),
ps AS (
    SELECT VendorNumber, Brand, Classification,
        min(VendorName) AS VendorName,
        min(Description) AS Description,
        CAST(sum(Quantity) AS DECIMAL(38,4)) AS PurchaseQuantity,
        CAST(sum(Dollars) AS DECIMAL(38,4)) AS PurchaseCost,
        CAST(count(*) FILTER (WHERE HasOrder) AS BIGINT) AS PurchaseLineCount,
        CAST(COALESCE(sum(LeadDays), 0) AS BIGINT) AS LeadDaySum,
        CAST(count(LeadDays) AS BIGINT) AS LeadDayCount
    FROM p_lead
    GROUP BY VendorNumber, Brand, Classification
),
s_lines AS (
    SELECT
        VendorNo AS VendorNumber,
        Brand,
        COALESCE(NULLIF(regexp_replace(Classification, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unclassified') AS Classification,
        COALESCE(NULLIF(regexp_replace(VendorName, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown') AS VendorName,
        COALESCE(NULLIF(regexp_replace(Description, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown') AS Description,
        COALESCE(TRY_CAST(SalesQuantity AS DECIMAL(18,4)), 0) AS SalesQuantity,
        COALESCE(TRY_CAST(SalesDollars AS DECIMAL(18,4)), 0) AS SalesDollars,
        COALESCE(TRY_CAST(ExciseTax AS DECIMAL(18,4)), 0) AS ExciseTax,
        SalesDate
    FROM store_sales
),
ss AS (
    SELECT VendorNumber, Brand, Classification,
        min(VendorName) AS VendorName,
        min(Description) AS Description,
        CAST(sum(SalesQuantity) AS DECIMAL(38,4)) AS SalesQuantity,
        CAST(sum(SalesDollars) AS DECIMAL(38,4)) AS Revenue,
        CAST(sum(ExciseTax) AS DECIMAL(38,4)) AS ExciseTax
    FROM s_lines
    GROUP BY VendorNumber, Brand, Classification
),
pr_lines AS (
    SELECT
        row_number() OVER () AS pos,
        VendorNumber,
        Brand,
        COALESCE(NULLIF(regexp_replace(Classification, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unclassified') AS Classification,
        COALESCE(NULLIF(regexp_replace(VendorName, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown') AS VendorName,
        COALESCE(NULLIF(regexp_replace(Description, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown') AS Description,
        COALESCE(TRY_CAST(Price AS DECIMAL(18,4)), 0) AS Price,
        COALESCE(TRY_CAST(PurchasePrice AS DECIMAL(18,4)), 0) AS PurchasePrice,
        COALESCE(TRY_CAST(Volume AS DECIMAL(18,4)), 0) AS Volume
    FROM purchase_prices
),
pr AS (
    SELECT VendorNumber, Brand, Classification,
        min(VendorName) AS VendorName,
        arg_min(Description, pos) AS Description,
        CAST(sum(Price) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS ReferenceRetailPrice,
        CAST(sum(PurchasePrice) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS ReferencePurchasePrice,
        CAST(sum(Volume) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS VolumeML
    FROM pr_lines
    GROUP BY VendorNumber, Brand, Classification
),
vf AS (
    SELECT VendorNumber,
        min(COALESCE(NULLIF(regexp_replace(VendorName, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown')) AS VendorName,
        CAST(sum(COALESCE(TRY_CAST(Freight AS DECIMAL(18,4)), 0)) AS DECIMAL(38,4)) AS FreightCost,
        CAST(sum(COALESCE(TRY_CAST(Dollars AS DECIMAL(18,4)), 0)) AS DECIMAL(38,4)) AS InvoiceValue,
        CAST(count(DISTINCT CASE WHEN PONumber IS NOT NULL AND PONumber <> '' THEN PONumber END) AS BIGINT) AS InvoiceCount
    FROM vendor_invoices
    GROUP BY VendorNumber
),
stock_lines AS (
    SELECT COALESCE(Brand, 0) AS Brand,
        COALESCE(NULLIF(regexp_replace(Description, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown') AS Description,
        COALESCE(TRY_CAST(onHand AS DECIMAL(18,4)), 0) AS bu,
        COALESCE(TRY_CAST(onHand AS DECIMAL(18,4)), 0) * COALESCE(TRY_CAST(Price AS DECIMAL(18,4)), 0) AS bv,
        CAST(0 AS DECIMAL(18,4)) AS eu,
        CAST(0 AS DECIMAL(18,4)) * CAST(0 AS DECIMAL(18,4)) AS ev
    FROM begin_inventory
    UNION ALL
    SELECT COALESCE(Brand, 0) AS Brand,
        COALESCE(NULLIF(regexp_replace(Description, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown') AS Description,
        CAST(0 AS DECIMAL(18,4)) AS bu,
        CAST(0 AS DECIMAL(18,4)) * CAST(0 AS DECIMAL(18,4)) AS bv,
        COALESCE(TRY_CAST(onHand AS DECIMAL(18,4)), 0) AS eu,
        COALESCE(TRY_CAST(onHand AS DECIMAL(18,4)), 0) * COALESCE(TRY_CAST(Price AS DECIMAL(18,4)), 0) AS ev
    FROM end_inventory
),
st AS (
    SELECT Brand, Description,
        CAST(sum(bu) AS DECIMAL(38,4)) AS BeginningInventoryUnits,
        CAST(sum(bv) AS DECIMAL(38,4)) AS BeginningInventoryRetailValue,
        CAST(sum(eu) AS DECIMAL(38,4)) AS EndingInventoryUnits,
        CAST(sum(ev) AS DECIMAL(38,4)) AS EndingInventoryRetailValue,
        CAST(sum(eu) - sum(bu) AS DECIMAL(38,4)) AS InventoryChangeUnits
    FROM stock_lines
    GROUP BY Brand, Description
),
bp AS (
    SELECT
        COALESCE(ps.VendorNumber, ss.VendorNumber) AS VendorNumber,
        COALESCE(ps.Brand, ss.Brand) AS Brand,
        COALESCE(ps.Classification, ss.Classification) AS Classification,
        ps.VendorName AS PurchaseVendorName,
        ss.VendorName AS SalesVendorName,
        ps.Description AS PurchaseDescription,
        ss.Description AS SalesDescription,
        COALESCE(ps.PurchaseQuantity, 0) AS PurchaseQuantity,
        COALESCE(ps.PurchaseCost, 0) AS PurchaseCost,
        COALESCE(ps.PurchaseLineCount, 0) AS PurchaseLineCount,
        COALESCE(ps.LeadDaySum, 0) AS LeadDaySum,
        COALESCE(ps.LeadDayCount, 0) AS LeadDayCount,
        COALESCE(ss.SalesQuantity, 0) AS SalesQuantity,
        COALESCE(ss.Revenue, 0) AS Revenue,
        COALESCE(ss.ExciseTax, 0) AS ExciseTax
    FROM ps FULL OUTER JOIN ss
        ON ps.VendorNumber IS NOT DISTINCT FROM ss.VendorNumber
        AND ps.Brand IS NOT DISTINCT FROM ss.Brand
        AND ps.Classification = ss.Classification
),
bprof AS (
    SELECT *,
        CAST(Revenue - PurchaseCost AS DECIMAL(38,4)) AS GrossProfit,
        CASE WHEN Revenue > 0 THEN CAST(Revenue - PurchaseCost AS DOUBLE) / CAST(Revenue AS DOUBLE) ELSE 0.0 END * 100 AS GrossMarginPct,
        CASE WHEN PurchaseQuantity > 0 THEN CAST(PurchaseCost AS DOUBLE) / CAST(PurchaseQuantity AS DOUBLE) ELSE 0.0 END AS AvgUnitCost,
        CASE WHEN SalesQuantity > 0 THEN CAST(Revenue AS DOUBLE) / CAST(SalesQuantity AS DOUBLE) ELSE 0.0 END AS AvgUnitRevenue,
        CASE WHEN PurchaseQuantity > 0 THEN CAST(SalesQuantity AS DOUBLE) / CAST(PurchaseQuantity AS DOUBLE) ELSE 0.0 END AS StockTurnover,
        CASE WHEN PurchaseCost > 0 THEN CAST(Revenue AS DOUBLE) / CAST(PurchaseCost AS DOUBLE) ELSE 0.0 END AS SalesToPurchaseRatio,
        CASE WHEN LeadDayCount > 0 THEN CAST(LeadDaySum AS DOUBLE) / CAST(LeadDayCount AS DOUBLE) ELSE 0.0 END AS AvgLeadDays
    FROM bp
),
spend AS (
    SELECT VendorNumber, sum(PurchaseCost) AS VendorPurchaseCost
    FROM bp WHERE VendorNumber IS NOT NULL GROUP BY VendorNumber
),
bfreight AS (
    SELECT b.*,
        COALESCE(vf.FreightCost, 0) AS FreightCost,
        COALESCE(vf.InvoiceValue, 0) AS InvoiceValue,
        COALESCE(vf.InvoiceCount, 0) AS InvoiceCount,
        vf.VendorName AS InvoiceVendorName,
        CASE WHEN b.VendorNumber IS NOT NULL AND COALESCE(sp.VendorPurchaseCost, 0) > 0
            THEN CAST(COALESCE(vf.FreightCost, 0) AS DOUBLE) * CAST(b.PurchaseCost AS DOUBLE) / CAST(sp.VendorPurchaseCost AS DOUBLE)
            ELSE 0.0 END AS AllocatedFreight
    FROM bprof b
    LEFT JOIN vf ON b.VendorNumber IS NOT DISTINCT FROM vf.VendorNumber
    LEFT JOIN spend sp ON b.VendorNumber = sp.VendorNumber
),
badj AS (
    SELECT *,
        CAST(Revenue - PurchaseCost AS DOUBLE) - AllocatedFreight AS AdjustedProfit,
        CASE WHEN Revenue > 0 THEN (CAST(Revenue - PurchaseCost AS DOUBLE) - AllocatedFreight) / CAST(Revenue AS DOUBLE) ELSE 0.0 END * 100 AS AdjustedMarginPct
    FROM bfreight
),
bprice AS (
    SELECT b.*,
        pr.VendorName AS PriceVendorName,
        pr.Description AS PriceDescription,
        COALESCE(pr.ReferenceRetailPrice, 0.0) AS ReferenceRetailPrice,
        COALESCE(pr.ReferencePurchasePrice, 0.0) AS ReferencePurchasePrice,
        COALESCE(pr.VolumeML, 0.0) AS VolumeML
    FROM badj b
    LEFT JOIN pr ON b.VendorNumber IS NOT DISTINCT FROM pr.VendorNumber
        AND b.Brand IS NOT DISTINCT FROM pr.Brand
        AND b.Classification = pr.Classification
),
bstock AS (
    SELECT b.*,
        COALESCE(st.BeginningInventoryUnits, 0) AS BeginningInventoryUnits,
        COALESCE(st.BeginningInventoryRetailValue, 0) AS BeginningInventoryRetailValue,
        COALESCE(st.EndingInventoryUnits, 0) AS EndingInventoryUnits,
        COALESCE(st.EndingInventoryRetailValue, 0) AS EndingInventoryRetailValue
    FROM bprice b
    LEFT JOIN st ON b.Brand = st.Brand AND b.PriceDescription = st.Description
),
brand_rows AS (
    SELECT *,
        COALESCE(PurchaseVendorName, SalesVendorName, PriceVendorName, InvoiceVendorName) AS VendorName,
        COALESCE(PurchaseDescription, SalesDescription, PriceDescription, 'Unknown') AS Description,
        CAST(EndingInventoryUnits - BeginningInventoryUnits AS DECIMAL(38,4)) AS InventoryChangeUnits,
        CAST(CASE WHEN EndingInventoryUnits > 0 THEN EndingInventoryUnits
             ELSE greatest(PurchaseQuantity - SalesQuantity, 0) END AS DECIMAL(38,4)) AS UnsoldQuantity,
        CAST(CAST(CASE WHEN EndingInventoryUnits > 0 THEN EndingInventoryUnits
             ELSE greatest(PurchaseQuantity - SalesQuantity, 0) END AS DECIMAL(38,4)) AS DOUBLE)
            * CASE WHEN AvgUnitCost > 0 THEN AvgUnitCost ELSE ReferencePurchasePrice END AS InventoryAtRisk,
        CASE WHEN BeginningInventoryUnits + PurchaseQuantity > 0
            THEN CAST(SalesQuantity AS DOUBLE) / CAST(BeginningInventoryUnits + PurchaseQuantity AS DOUBLE)
            ELSE 0.0 END AS SellThroughRate
    FROM bstock
),
vendor_rollup AS (
    SELECT VendorNumber,
        CAST(count(DISTINCT Brand) AS BIGINT) AS BrandCount,
        CAST(count(DISTINCT Classification) AS BIGINT) AS CategoryCount,
        CAST(sum(PurchaseQuantity) AS DECIMAL(38,4)) AS PurchaseQuantity,
        CAST(sum(SalesQuantity) AS DECIMAL(38,4)) AS SalesQuantity,
        CAST(sum(PurchaseCost) AS DECIMAL(38,4)) AS PurchaseCost,
        CAST(sum(Revenue) AS DECIMAL(38,4)) AS Revenue,
        CAST(sum(Revenue) - sum(PurchaseCost) AS DECIMAL(38,4)) AS GrossProfit,
        CASE WHEN VendorNumber IS NOT NULL AND sum(PurchaseCost) > 0 THEN CAST(max(FreightCost) AS DOUBLE) ELSE 0.0 END AS AllocatedFreight,
        CAST(sum(Revenue) - sum(PurchaseCost) AS DOUBLE)
            - CASE WHEN VendorNumber IS NOT NULL AND sum(PurchaseCost) > 0 THEN CAST(max(FreightCost) AS DOUBLE) ELSE 0.0 END AS AdjustedProfit,
        CAST(sum(ExciseTax) AS DECIMAL(38,4)) AS ExciseTax,
        CAST(sum(CAST(InventoryAtRisk AS DECIMAL(30,10))) AS DOUBLE) AS InventoryAtRisk,
        CAST(sum(UnsoldQuantity) AS DECIMAL(38,4)) AS UnsoldQuantity,
        CAST(sum(BeginningInventoryUnits) AS DECIMAL(38,4)) AS BeginningInventoryUnits,
        CAST(sum(EndingInventoryUnits) AS DECIMAL(38,4)) AS EndingInventoryUnits,
        CAST(sum(EndingInventoryUnits) - sum(BeginningInventoryUnits) AS DECIMAL(38,4)) AS InventoryChangeUnits,
        CAST(sum(EndingInventoryRetailValue) AS DECIMAL(38,4)) AS EndingInventoryRetailValue,
        CAST(sum(PurchaseLineCount) AS BIGINT) AS PurchaseLineCount,
        CAST(max(InvoiceCount) AS BIGINT) AS InvoiceCount,
        CAST(sum(LeadDaySum) AS BIGINT) AS AvgLeadDaysWeightedSum,
        CAST(sum(LeadDayCount) AS BIGINT) AS AvgLeadDaysWeight,
        CASE WHEN sum(Revenue) > 0 THEN CAST(sum(Revenue) - sum(PurchaseCost) AS DOUBLE) / CAST(sum(Revenue) AS DOUBLE) ELSE 0.0 END * 100 AS GrossMarginPct,
        CASE WHEN sum(Revenue) > 0 THEN
            (CAST(sum(Revenue) - sum(PurchaseCost) AS DOUBLE)
             - CASE WHEN VendorNumber IS NOT NULL AND sum(PurchaseCost) > 0 THEN CAST(max(FreightCost) AS DOUBLE) ELSE 0.0 END)
            / CAST(sum(Revenue) AS DOUBLE) ELSE 0.0 END * 100 AS AdjustedMarginPct,
        CASE WHEN sum(PurchaseQuantity) > 0 THEN CAST(sum(SalesQuantity) AS DOUBLE) / CAST(sum(PurchaseQuantity) AS DOUBLE) ELSE 0.0 END AS StockTurnover,
        CASE WHEN sum(BeginningInventoryUnits) + sum(PurchaseQuantity) > 0
            THEN CAST(sum(SalesQuantity) AS DOUBLE) / CAST(sum(BeginningInventoryUnits) + sum(PurchaseQuantity) AS DOUBLE) ELSE 0.0 END AS SellThroughRate,
        CASE WHEN sum(PurchaseCost) > 0 THEN CAST(sum(Revenue) AS DOUBLE) / CAST(sum(PurchaseCost) AS DOUBLE) ELSE 0.0 END AS SalesToPurchaseRatio,
        CASE WHEN sum(LeadDayCount) > 0 THEN CAST(sum(LeadDaySum) AS DOUBLE) / CAST(sum(LeadDayCount) AS DOUBLE) ELSE 0.0 END AS AvgLeadDays,
        arg_min(VendorName, (-Revenue, -AdjustedProfit, Brand, Classification)) AS VendorName
    FROM brand_rows
    GROUP BY VendorNumber
),
vendor_ranked AS (
    SELECT *,
        count(*) OVER () AS n,
        35 * (2 * (rank() OVER (ORDER BY AdjustedProfit) - 1) + count(*) OVER (PARTITION BY AdjustedProfit) + 1)
        + 25 * (2 * (rank() OVER (ORDER BY AdjustedMarginPct) - 1) + count(*) OVER (PARTITION BY AdjustedMarginPct) + 1)
        + 15 * (2 * (rank() OVER (ORDER BY StockTurnover) - 1) + count(*) OVER (PARTITION BY StockTurnover) + 1)
        + 10 * (2 * (rank() OVER (ORDER BY CAST(Revenue AS DOUBLE)) - 1) + count(*) OVER (PARTITION BY CAST(Revenue AS DOUBLE)) + 1)
        + 10 * (2 * (rank() OVER (ORDER BY AvgLeadDays DESC) - 1) + count(*) OVER (PARTITION BY AvgLeadDays) + 1)
        + 5 * (2 * (rank() OVER (ORDER BY SellThroughRate) - 1) + count(*) OVER (PARTITION BY SellThroughRate) + 1)
        AS ScoreNumerator
    FROM vendor_rollup
),
vendor_summary AS (
    SELECT *,
        CASE WHEN sum(Revenue) OVER () > 0 THEN CAST(Revenue AS DOUBLE) / CAST(sum(Revenue) OVER () AS DOUBLE) ELSE 0.0 END * 100 AS RevenueSharePct,
        CASE WHEN sum(PurchaseCost) OVER () > 0 THEN CAST(PurchaseCost AS DOUBLE) / CAST(sum(PurchaseCost) OVER () AS DOUBLE) ELSE 0.0 END * 100 AS CostSharePct,
        CAST(ScoreNumerator AS DOUBLE) / CAST(2 * n AS DOUBLE) AS PerformanceScore,
        CAST(dense_rank() OVER (ORDER BY ScoreNumerator DESC) AS BIGINT) AS PerformanceRank,
        CASE WHEN ScoreNumerator <= 70 * n THEN 'Critical'
             WHEN ScoreNumerator <= 120 * n THEN 'Watchlist'
             WHEN ScoreNumerator <= 160 * n THEN 'Stable'
             ELSE 'High Impact' END AS PerformanceTier
    FROM vendor_ranked
),
category_summary AS (
    SELECT Classification,
        CAST(count(DISTINCT VendorNumber) AS BIGINT) AS VendorCount,
        CAST(count(DISTINCT Brand) AS BIGINT) AS BrandCount,
        CAST(sum(PurchaseCost) AS DECIMAL(38,4)) AS PurchaseCost,
        CAST(sum(Revenue) AS DECIMAL(38,4)) AS Revenue,
        CAST(sum(Revenue) - sum(PurchaseCost) AS DECIMAL(38,4)) AS GrossProfit,
        CAST(sum(Revenue) - sum(PurchaseCost) AS DOUBLE) - CAST(sum(CAST(AllocatedFreight AS DECIMAL(30,10))) AS DOUBLE) AS AdjustedProfit,
        CAST(sum(CAST(InventoryAtRisk AS DECIMAL(30,10))) AS DOUBLE) AS InventoryAtRisk,
        CASE WHEN sum(Revenue) > 0 THEN CAST(sum(Revenue) - sum(PurchaseCost) AS DOUBLE) / CAST(sum(Revenue) AS DOUBLE) ELSE 0.0 END * 100 AS GrossMarginPct
    FROM brand_rows
    GROUP BY Classification
),
risk_thresholds AS (
    SELECT quantile_cont(InventoryAtRisk, 0.75) AS p75, quantile_cont(InventoryAtRisk, 0.9) AS p90
    FROM vendor_rollup
)
