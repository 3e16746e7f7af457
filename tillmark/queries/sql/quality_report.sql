-- uses: clean_orders, dim_customers, dim_menu_items, dim_campaigns, fct_experiment_assignments
-- uses: check_accepted_values, check_customer_order_dates, check_orders_deduped
WITH results(model, column_name, check_name, violations) AS (
    SELECT 'dim_customers', 'customer_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL SELECT 'fct_orders', 'order_id', 'unique', count(*)
    FROM (SELECT 1 FROM clean_orders GROUP BY order_id HAVING count(order_id) > 1)
    UNION ALL SELECT 'dim_menu_items', 'menu_item_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_menu_items GROUP BY menu_item_id HAVING count(menu_item_id) > 1)
    UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', count(*) - count(customer_id)
    FROM dim_customers
    UNION ALL SELECT 'fct_orders', 'order_id', 'not_null', count(*) - count(order_id)
    FROM clean_orders
    UNION ALL SELECT 'dim_menu_items', 'menu_item_id', 'not_null', count(*) - count(menu_item_id)
    FROM dim_menu_items
    UNION ALL SELECT 'fct_orders', 'customer_id', 'not_null', count(*) - count(customer_id)
    FROM clean_orders
    UNION ALL SELECT 'fct_experiment_assignments', 'customer_id', 'not_null', count(*)
    FROM fct_experiment_assignments WHERE customer_id IS NULL
    UNION ALL SELECT 'fct_experiment_assignments', 'campaign_id', 'not_null', count(*)
    FROM fct_experiment_assignments WHERE campaign_id IS NULL
    UNION ALL SELECT 'fct_orders', 'customer_id', 'relationships', count(customer_id)
    FROM clean_orders ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'fct_experiment_assignments', 'customer_id', 'relationships',
        count(customer_id)
    FROM fct_experiment_assignments ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'fct_experiment_assignments', 'campaign_id', 'relationships',
        count(campaign_id)
    FROM fct_experiment_assignments ANTI JOIN dim_campaigns USING (campaign_id)
    UNION ALL SELECT 'dim_menu_items', 'category', 'accepted_values', count(*)
    FROM check_accepted_values WHERE model = 'dim_menu_items'
    UNION ALL SELECT 'fct_orders', 'order_id', 'deduped', count(*)
    FROM check_orders_deduped WHERE model = 'fct_orders'
    UNION ALL SELECT 'fct_orders', 'total_amount', 'non_negative', count(*)
    FROM clean_orders WHERE total_amount < 0
    UNION ALL SELECT 'dim_customers', 'last_order', 'order_dates', count(*)
    FROM check_customer_order_dates
)
SELECT *, violations = 0 AS passed FROM results
