-- uses: clean_orders
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
    count(*) AS total_orders, sum(total_amount)::DECIMAL(20, 2) AS total_spend
FROM clean_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
