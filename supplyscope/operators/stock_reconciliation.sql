-- uses: vendor_chain
SELECT Brand, Description, BeginningInventoryUnits, BeginningInventoryRetailValue,
    EndingInventoryUnits, EndingInventoryRetailValue, InventoryChangeUnits
FROM st
