-- uses: sold_lines
SELECT customer_id, count(DISTINCT order_id) AS seasonal_orders
FROM sold_lines
WHERE is_seasonal
GROUP BY customer_id
