-- uses: dim_customers
SELECT customer_id, first_order, last_order
FROM dim_customers
WHERE last_order NOT BETWEEN first_order AND DATE '2024-06-28'
