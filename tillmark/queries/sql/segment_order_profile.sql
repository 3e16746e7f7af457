-- uses: segmented_customers, clean_orders
SELECT segment_id, segment_name, count(DISTINCT customer_id) AS num_customers,
    count(order_id) AS total_orders, total_orders / num_customers AS avg_orders_per_customer,
    avg(total_amount) AS avg_order_value
FROM segmented_customers
LEFT JOIN clean_orders USING (customer_id)
WHERE segment_id IN (3, 4)
GROUP BY segment_id, segment_name
