-- uses: vendor_chain
SELECT COALESCE(CAST(sum(CAST(InventoryAtRisk AS DECIMAL(30,10))) AS DOUBLE), 0.0) AS InventoryAtRisk,
    COALESCE(CAST(sum(CAST(InventoryAtRisk AS DECIMAL(30,10))) AS DOUBLE), 0.0) * 0.1 AS WorkingCapitalRelease
FROM vendor_rollup
