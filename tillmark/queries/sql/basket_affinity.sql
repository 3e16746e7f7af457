-- uses: sold_lines, segmented_customers, basket_cooccurrence
WITH segment_lines AS (
    SELECT segment_id, menu_item_id, order_id
    FROM sold_lines JOIN segmented_customers USING (customer_id)
),
totals AS (
    SELECT segment_id, count(DISTINCT order_id) AS segment_baskets FROM segment_lines GROUP BY ALL
),
singles AS (
    SELECT segment_id, menu_item_id, count(DISTINCT order_id) FROM segment_lines GROUP BY ALL
)
SELECT segment_id, item_a_id, item_b_id, item_a, item_b, cooccurring_orders,
    segment_baskets, item_a_baskets, item_b_baskets,
    cooccurring_orders / segment_baskets AS support,
    cooccurring_orders / item_a_baskets AS confidence_a_to_b,
    cooccurring_orders / item_b_baskets AS confidence_b_to_a,
    cooccurring_orders * segment_baskets / (item_a_baskets * item_b_baskets) AS lift
FROM basket_cooccurrence
JOIN totals USING (segment_id)
JOIN singles AS a(segment_id, item_a_id, item_a_baskets) USING (segment_id, item_a_id)
JOIN singles AS b(segment_id, item_b_id, item_b_baskets) USING (segment_id, item_b_id)
