-- uses: clean_orders, stg_customers, sold_lines, valued_baskets
SELECT category AS dominant_category, avg(basket_value) AS avg_basket_value,
    avg(total_orders) AS avg_future_orders, avg(total_spend) AS avg_future_spend
FROM sold_lines AS l
JOIN valued_baskets USING (customer_id)
WHERE l.order_id IN (
    SELECT min(order_id)
    FROM clean_orders
    JOIN stg_customers USING (customer_id)
    GROUP BY customer_id
)
GROUP BY category
ORDER BY avg_future_spend DESC NULLS LAST, category NULLS FIRST
