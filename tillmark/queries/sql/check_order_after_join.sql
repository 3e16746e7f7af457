-- uses: clean_orders, stg_customers
SELECT order_id, customer_id, order_date, join_date, (join_date - order_date)::INTEGER AS days_early
FROM clean_orders
JOIN stg_customers USING (customer_id)
WHERE order_date < join_date
