WITH keys(table_name, column_name, key_value) AS (
    SELECT 'raw_orders', 'orderid', orderid FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'orderitemid', orderitemid FROM raw_order_items
    UNION ALL SELECT 'raw_exposures', 'exposureid', exposureid FROM raw_exposures
    UNION ALL SELECT 'raw_customers', 'customerid', customerid FROM raw_customers
    UNION ALL SELECT 'raw_menu_items', 'menuitemid', menuitemid FROM raw_menu_items
)
SELECT *, count(*) AS n_records
FROM keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
