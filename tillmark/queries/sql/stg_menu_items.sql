SELECT menuitemid AS menu_item_id, itemname AS item_name, category, price, cost,
    available AS is_available
FROM raw_menu_items
