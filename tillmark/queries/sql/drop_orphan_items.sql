-- uses: stg_order_items
SELECT *
FROM stg_order_items
WHERE menu_item_id IN (SELECT menuitemid FROM raw_menu_items)
