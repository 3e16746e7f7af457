-- uses: clean_orders, fct_order_items
SELECT o.*,
    nullif((SELECT count(*) FROM fct_order_items AS l WHERE l.order_id = o.order_id), 0)
        AS total_items_in_basket
FROM clean_orders AS o
