SELECT 'purchases' AS table_name, CAST(count(*) AS BIGINT) AS "rows",
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS BIGINT) AS distinct_rows,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS BIGINT) AS repeated FROM purchases
UNION ALL
SELECT 'store_sales', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM store_sales)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_sales)) FROM store_sales
UNION ALL
SELECT 'purchase_prices', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_prices)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_prices)) FROM purchase_prices
UNION ALL
SELECT 'vendor_invoices', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_invoices)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_invoices)) FROM vendor_invoices
UNION ALL
SELECT 'begin_inventory', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM begin_inventory)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM begin_inventory)) FROM begin_inventory
UNION ALL
SELECT 'end_inventory', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM end_inventory)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM end_inventory)) FROM end_inventory
