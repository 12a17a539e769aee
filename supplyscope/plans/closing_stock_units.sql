-- uses: vendor_chain
SELECT CAST(COALESCE(sum(EndingInventoryUnits), 0) AS DECIMAL(38,4)) AS ClosingStockUnits
FROM vendor_rollup
