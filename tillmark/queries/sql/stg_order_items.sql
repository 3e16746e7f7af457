SELECT orderid AS order_id, orderitemid AS order_item_id, menuitemid AS menu_item_id,
    quantity, priceeach AS price_each, linetotal AS line_total
FROM raw_order_items
