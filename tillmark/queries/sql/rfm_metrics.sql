-- uses: clean_orders, buyer_totals
SELECT customer_id, ((SELECT max(order_date) FROM clean_orders) + 1 - last_order)::INTEGER AS r,
    total_orders AS f, coalesce(total_spend, 0)::DECIMAL(20, 2) AS m
FROM buyer_totals
WHERE last_order IS NOT NULL
