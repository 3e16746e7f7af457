-- uses: first_order_lines, stg_customers
SELECT menu_item_id, item_name, category, count(DISTINCT customer_id) AS total_starters,
    count(*) FILTER (segment_id = 3 AND order_date - join_date <= 60) AS starters_who_became_loyal,
    starters_who_became_loyal / total_starters AS loyal_rate_among_starters
FROM first_order_lines
LEFT JOIN stg_customers USING (customer_id)
GROUP BY menu_item_id, item_name, category
HAVING total_starters >= 5
ORDER BY loyal_rate_among_starters DESC, menu_item_id
