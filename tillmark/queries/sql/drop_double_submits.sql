-- uses: clean_orders, repeated_purchases
SELECT *
FROM clean_orders
WHERE order_id NOT IN (
    SELECT order_id
    FROM repeated_purchases
    WHERE earlier_order_id IN (SELECT order_id FROM clean_orders)
)
