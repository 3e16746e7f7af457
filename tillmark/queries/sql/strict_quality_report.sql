-- uses: clean_orders, dim_customers, dim_menu_items, fct_order_items, drop_double_submits
-- uses: check_order_after_join
WITH results(model, column_name, check_name, violations) AS (
    SELECT 'dim_customers', 'email', 'not_null', count(*) FROM dim_customers WHERE email IS NULL
    UNION ALL SELECT 'dim_customers', 'email', 'trimmed', count(*)
    FROM dim_customers WHERE email LIKE ' %' OR email LIKE '% '
    UNION ALL SELECT 'dim_customers', 'customer_name', 'trimmed', count(*)
    FROM dim_customers WHERE customer_name LIKE ' %' OR customer_name LIKE '% '
    UNION ALL SELECT 'fct_orders', 'order_id', 'no_double_submits', count(*)
    FROM clean_orders ANTI JOIN drop_double_submits USING (order_id)
    UNION ALL SELECT 'fct_orders', 'order_date', 'not_null', count(*)
    FROM clean_orders WHERE order_date IS NULL
    UNION ALL SELECT 'fct_orders', 'order_date', 'after_join', count(*) FROM check_order_after_join
    UNION ALL SELECT 'fct_order_items', 'quantity', 'non_negative', count(*)
    FROM fct_order_items WHERE quantity < 0
    UNION ALL SELECT 'fct_order_items', 'menu_item_id', 'relationships', count(menu_item_id)
    FROM fct_order_items ANTI JOIN dim_menu_items USING (menu_item_id)
)
SELECT *, violations = 0 AS passed FROM results
