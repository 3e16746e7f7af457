-- uses: first_order_lines, clean_orders
WITH followed AS (
    SELECT *, (
        SELECT count(*)
        FROM clean_orders AS o
        WHERE o.customer_id = l.customer_id AND o.order_date > l.order_date
    ) AS later_orders
    FROM first_order_lines AS l
)
SELECT menu_item_id, item_name, category,
    count(DISTINCT customer_id) AS customers_who_started_with_item,
    avg(later_orders) FILTER (later_orders > 0) AS avg_future_orders_after_item
FROM followed
GROUP BY menu_item_id, item_name, category
HAVING customers_who_started_with_item >= 5
ORDER BY avg_future_orders_after_item DESC NULLS LAST, menu_item_id
