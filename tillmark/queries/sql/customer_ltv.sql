-- uses: clean_orders
SELECT customer_id, avg(total_amount) AS aov, max(order_date) AS last_order,
    min(order_date) AS first_order, count(*) AS total_orders,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
    (last_order - first_order)::INTEGER AS lifespan_days,
    (lifespan_days + 1) / 30 AS lifespan_months,
    total_orders / lifespan_months AS monthly_frequency
FROM clean_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
