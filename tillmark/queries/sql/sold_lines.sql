-- uses: clean_orders, fct_order_items, dim_menu_items
SELECT *
FROM clean_orders
JOIN fct_order_items USING (order_id)
JOIN dim_menu_items USING (menu_item_id)
