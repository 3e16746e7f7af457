-- uses: stg_orders
SELECT 'order_id' AS column_name, * FROM stg_orders WHERE order_id IS NULL
UNION ALL SELECT 'customer_id', * FROM stg_orders WHERE customer_id IS NULL
UNION ALL SELECT 'order_date', * FROM stg_orders WHERE order_date IS NULL
