-- uses: sold_lines, segmented_customers
SELECT segment_id, segment_name, a.menu_item_id AS item_a_id, b.menu_item_id AS item_b_id,
    a.item_name AS item_a, b.item_name AS item_b, count(DISTINCT order_id) AS cooccurring_orders
FROM sold_lines AS a
JOIN sold_lines AS b USING (order_id, customer_id)
JOIN segmented_customers USING (customer_id)
WHERE a.menu_item_id < b.menu_item_id AND segment_name IS NOT NULL
GROUP BY ALL
ORDER BY segment_id, cooccurring_orders DESC, item_a_id, item_b_id
