WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'raw_orders', 'customerid', customerid
    FROM raw_orders ANTI JOIN raw_customers USING (customerid)
    UNION ALL
    SELECT 'raw_assignments', 'customerid', customerid
    FROM raw_assignments ANTI JOIN raw_customers USING (customerid)
    UNION ALL
    SELECT 'raw_assignments', 'campaignid', campaignid
    FROM raw_assignments ANTI JOIN raw_campaigns USING (campaignid)
    UNION ALL
    SELECT 'raw_order_items', 'menuitemid', menuitemid
    FROM raw_order_items ANTI JOIN raw_menu_items USING (menuitemid)
    UNION ALL
    SELECT 'raw_order_items', 'orderid', orderid
    FROM raw_order_items ANTI JOIN raw_orders USING (orderid)
)
SELECT *, count(*) AS n_records
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
