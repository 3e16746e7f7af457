-- uses: clean_orders, sold_lines
SELECT *
FROM sold_lines
WHERE order_id IN (
    SELECT first(order_id ORDER BY order_date, order_id)
    FROM clean_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
