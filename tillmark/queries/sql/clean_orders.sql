-- uses: stg_orders
SELECT *
FROM stg_orders
WHERE order_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
