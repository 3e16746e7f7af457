-- uses: stg_menu_items, clean_orders, fct_order_items
WITH counted AS (
    SELECT * FROM fct_order_items
    WHERE quantity > 0 AND line_total IS NOT NULL
        AND order_id IN (SELECT order_id FROM clean_orders)
)
SELECT menu_item_id, item_name, category,
    coalesce(sum(quantity), 0)::DECIMAL(20, 2) AS units_sold,
    coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue,
    (units_sold * cost)::DECIMAL(30, 4) AS cost_of_goods,
    (revenue - cost_of_goods)::DECIMAL(31, 4) AS gross_margin,
    gross_margin::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_rate
FROM stg_menu_items
LEFT JOIN counted USING (menu_item_id)
GROUP BY menu_item_id, item_name, category, cost
